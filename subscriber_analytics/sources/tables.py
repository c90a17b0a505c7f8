"""Reading the operator's tables with their declared schemas.

A table lives at ``<folder>/<name>.parquet``, either one Parquet file or a folder of part
files, so the delivered files and the tables our jobs write are read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import BASE_TABLES, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared column names and types (no inference)."""
    return spark.read.schema(TABLES[name].struct()).parquet(table_path(folder, name))


class Tables:
    """Lazily read tables of one folder, by attribute or by name.

    ``Tables(spark, folder).billing`` reads ``billing`` once and hands back the same
    DataFrame afterwards. Tables may also be supplied directly (``overrides``), which is
    how jobs run on tables that another job produced in memory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no table {name} supplied and no folder to read it from")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given tables replace the stored ones."""
        merged = Tables(self.spark, self.folder, **self._frames)
        merged._frames.update(frames)
        return merged

    def names(self) -> tuple[str, ...]:
        return BASE_TABLES
