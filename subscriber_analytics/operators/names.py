"""Grouping on names that are equal ignoring case and accents.

Grouping a large fact table on a collated string is slow (it plans a sort-based
aggregate) and skews on popular names. Instead the folding is done once on the small
dimension that owns the name: each id is mapped to a numeric ``name_group`` (the
smallest id carrying an equal name) and a ``display_name`` (the smallest spelling in
binary order). Facts are then aggregated by id, joined to this mapping, and summed again
by ``name_group``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import folded


def fold_names(dim: DataFrame, id_col: str, name_col: str, fold: Callable[[str], Column] = folded) -> DataFrame:
    """Map each id of a dimension to its name group: (id_col, name_group, display_name).

    Names that ``fold`` makes equal share a group: by default those that differ only in
    case and accents. Every NULL name forms one group whose display_name is NULL.
    """
    w = Window.partitionBy(fold(name_col))
    return dim.select(
        F.col(id_col),
        F.min(id_col).over(w).alias("name_group"),
        F.min(name_col).over(w).alias("display_name"),
    )


def customer_names(customer_profile: DataFrame) -> DataFrame:
    """One row per customer_id with one of its names (the smallest, so runs agree)."""
    return customer_profile.groupBy("customer_id").agg(F.min("full_name").alias("full_name"))


def customer_ids(customer_profile: DataFrame) -> DataFrame:
    """The distinct customer ids of the profile table."""
    return customer_profile.select("customer_id").distinct()
