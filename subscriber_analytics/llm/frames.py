"""Reading text tables and keeping intermediate results of text jobs on the shared folder."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder

# Texts differ in length by orders of magnitude, so Arrow batches are bounded by bytes as
# well as by rows; a Python worker then holds a few megabytes whatever the texts are.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

WHITE = " \t\n\x0b\f\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of ``folder``, with the batch bounds that text jobs rely on in force."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back.

    Cuts the lineage without relying on any executor's disk, and gives the planner the
    true size of the table, so that only sides measured as small are broadcast.
    """
    path = new_run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI; without a scheme it lies in the cluster's default file system."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(conf).makeQualified(found).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def shares(frame: DataFrame, text: str, share_bytes: int) -> int:
    """How many shares of about ``share_bytes`` the texts of ``frame`` divide into."""
    total = frame.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / share_bytes))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
