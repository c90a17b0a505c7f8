"""Deletes and key changes carried along the foreign-key edges of the model.

The declared actions (restrict or cascade, see ``schema.FOREIGN_KEYS``) are applied as
set operations: a request is a DataFrame of keys (or of old/new key pairs), blocking
children are found with semi joins, removals with anti joins and re-keying with a left
join to the mapping. A request that any restricting child blocks is refused as a whole
before anything is written. Changed tables are written to a new folder; the input
tables are never overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import TABLES, edges_into
from ..sources.tables import Tables, table_path
from .common import configured_partitions


class RequestRefused(Exception):
    """The request would break a restricting reference or collide with existing keys."""


def _key(table: str) -> str:
    key = TABLES[table].key
    if len(key) != 1:
        raise ValueError(f"{table} has a composite key; delete and re-key need a single-column key")
    return key[0]


def delete_blockers(t: Tables, table: str, keys: DataFrame) -> DataFrame:
    """Requested keys that a restricting child prevents from being deleted.

    ``keys`` holds the requested key values in a column named like the table's key.
    Returns (key, child_table, child_rows), child_rows counting the child rows as stored.
    """
    key = _key(table)
    requested = keys.select(key).repartition(configured_partitions(keys), key).distinct()
    # Counted before the join, so that a key with very many child rows is one row there. Spark
    # would move a semi join in front of the count; requested keys are distinct, so an inner one does.
    # Both sides hold a key once, so a hash table of the request stays small; merging them would need
    # two more sort buffers for every child table in each task.
    parts = [
        t[fk.child]
        .groupBy(F.col(fk.column).alias(key))
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .join(requested.hint("shuffle_hash"), key)
        .select(key, F.lit(fk.child).alias("child_table"), "child_rows")
        for fk in edges_into(table)
        if fk.on_delete == "restrict"
    ]
    if not parts:
        schema = f"{key} bigint, child_table string, child_rows bigint"
        return t.spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def cascade_delete(t: Tables, table: str, keys: DataFrame, target: str) -> DataFrame:
    """Delete the requested rows and the child rows that cascade; refuse if blocked.

    Writes the reduced parent and cascading child tables to ``target`` and returns
    (table_name, rows_removed) for each table written.
    """
    key = _key(table)
    # The request may be a long plan over large tables; it is worked out once.
    requested = keys.select(key).distinct().checkpoint()
    if not delete_blockers(t, table, requested).isEmpty():
        raise RequestRefused(f"a restricting child references a requested {table} key")
    changes = [(table, t[table], key)] + [
        (fk.child, t[fk.child], fk.column) for fk in edges_into(table) if fk.on_delete == "cascade"
    ]
    removed = []
    for name, df, column in changes:
        doomed = requested.select(F.col(key).alias(column))
        df.join(doomed, column, "left_anti").select(*df.columns).write.mode("errorifexists").parquet(
            table_path(target, name)
        )
        removed.append((name, df.join(doomed, column, "left_semi").count()))
    return t.spark.createDataFrame(removed, "table_name string, rows_removed bigint")


def cascade_rekey(t: Tables, table: str, mapping: DataFrame, target: str) -> DataFrame:
    """Change keys of ``table`` (mapping columns old_key, new_key) and carry the change
    to every child that cascades on update.

    Refused when a new key repeats, equals an existing key outside the mapping, or when
    a restricting child references a mapped key. Writes the parent and cascading child
    tables to ``target`` and returns (table_name, column_name, rows_changed).
    """
    key = _key(table)
    pairs = mapping.select("old_key", "new_key").distinct()
    repeated = pairs.groupBy("new_key").count().filter(F.col("count") > 1)
    ambiguous = pairs.groupBy("old_key").count().filter(F.col("count") > 1)
    if not ambiguous.isEmpty():
        raise RequestRefused(f"a {table} key is to become two new keys")
    existing = t[table].select(F.col(key).alias("new_key")).distinct()
    kept = existing.join(pairs.select(F.col("old_key").alias("new_key")), "new_key", "left_anti")
    collisions = pairs.join(kept, "new_key", "left_semi")
    if not repeated.isEmpty() or not collisions.isEmpty():
        raise RequestRefused(f"a new {table} key repeats or collides with an existing key")
    for fk in edges_into(table):
        if fk.on_update == "restrict":
            touched = t[fk.child].join(pairs, F.col(fk.column) == F.col("old_key"), "left_semi")
            if not touched.isEmpty():
                raise RequestRefused(f"{fk.child}.{fk.column} restricts changing a mapped {table} key")
    changes = [(table, key)] + [(fk.child, fk.column) for fk in edges_into(table) if fk.on_update == "cascade"]
    changed = []
    for name, column in changes:
        df = t[name]
        rekeyed = df.join(pairs.withColumnRenamed("old_key", column), column, "left").withColumn(
            column, F.coalesce(F.col("new_key"), F.col(column))
        )
        rekeyed.select(*df.columns).write.mode("errorifexists").parquet(table_path(target, name))
        changed.append((name, column, df.join(pairs, F.col(column) == F.col("old_key"), "left_semi").count()))
    return t.spark.createDataFrame(changed, "table_name string, column_name string, rows_changed bigint")


# DuckDB statements of the retirement of inactive subscriptions, used to test the jobs.
DELETE_BLOCKERS_SQL = """
WITH r AS (SELECT subscription_id FROM subscription WHERE lower(trim(status)) = 'inactive')
SELECT subscription_id, 'billing' AS child_table, count(*) AS child_rows
FROM billing WHERE subscription_id IN (SELECT subscription_id FROM r) GROUP BY 1
UNION ALL
SELECT subscription_id, 'usage_data' AS child_table, count(*) AS child_rows
FROM usage_data WHERE subscription_id IN (SELECT subscription_id FROM r) GROUP BY 1
"""

CASCADE_DELETE_SQL = """
WITH r AS (
  SELECT subscription_id FROM subscription
  WHERE lower(trim(status)) = 'inactive'
    AND subscription_id NOT IN (SELECT subscription_id FROM billing)
    AND subscription_id NOT IN (SELECT subscription_id FROM usage_data)
)
SELECT 'subscription' AS table_name, count(*) AS rows_removed FROM subscription
WHERE subscription_id IN (SELECT subscription_id FROM r)
UNION ALL
SELECT 'subscription_promotion' AS table_name, count(*) AS rows_removed FROM subscription_promotion
WHERE subscription_id IN (SELECT subscription_id FROM r)
"""
