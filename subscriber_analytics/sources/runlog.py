"""Restart-safe appends to Parquet tables through a log of committed runs.

Parquet folders have no transactions: a job stopped mid-write can leave part of its
files behind. A ``RunLog`` keeps each run's rows in its own partition folder
(``<path>/<output>/run_id=<id>``) and appends one commit record to ``<path>/_runs`` only
after every output of the run has been written. Readers see only committed runs, so a
stopped run leaves nothing visible, and a rerun of the same ``run_key`` either finds the
committed run (and does nothing) or writes a fresh attempt. If a key was committed twice,
the later run counts. Nothing is ever overwritten or deleted; a single writer per path is
assumed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, sub: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{sub}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def runs(self) -> DataFrame:
        """Committed runs: run_id, run_key, committed_at."""
        return self._read("_runs", RUNS_SCHEMA)

    def committed_run(self, run_key: str) -> str | None:
        """The run_id that committed ``run_key``, if any (at most one row reaches the driver)."""
        hit = self.runs().filter(F.col("run_key") == run_key).select("run_id").limit(1).collect()
        return hit[0]["run_id"] if hit else None

    def rows(self, output: str, schema: T.StructType, run_key: str | None = None) -> DataFrame:
        """Rows of ``output`` written by committed runs (optionally one run_key only)."""
        with_run = T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())])
        runs = self.runs()
        if run_key is not None:
            runs = runs.filter(F.col("run_key") == run_key)
        runs = runs.groupBy("run_key").agg(F.max_by("run_id", F.struct("committed_at", "run_id")).alias("run_id"))
        data = self._read(output, with_run)
        return data.join(runs.select("run_id"), "run_id", "left_semi").select(*schema.fieldNames())

    @staticmethod
    def new_run_id() -> str:
        return "r" + uuid.uuid4().hex

    def latest_run(self) -> str | None:
        """The most recently committed run_id, if any."""
        hit = self.runs().orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).select("run_id").limit(1).collect()
        return hit[0]["run_id"] if hit else None

    def write(self, run_key: str, outputs: dict[str, DataFrame]) -> str:
        """Write every output of one run, then commit it. Returns the new run_id."""
        run_id = self.new_run_id()
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(f"{self.path}/{name}/run_id={run_id}")
        self.commit(run_id, run_key)
        return run_id

    def commit(self, run_id: str, run_key: str) -> None:
        record = self.spark.createDataFrame([(run_id, run_key, datetime.now(timezone.utc).replace(tzinfo=None))], RUNS_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/_runs")
