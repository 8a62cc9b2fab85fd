"""Stored tables that are replaced or merged only after a write succeeds.

Each write goes to a new version folder below the table's root.  A version
becomes visible only when one row naming it is appended to the table's
commit log, so readers never see a half-written version, and a failed run
leaves the previous version in place.  Old versions are kept as history.

A table may also keep an append-only key log (rows tagged with the version
that wrote them); only keys of committed versions count, which lets an
upsert skip rows it has already merged even after a crash.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.session import table_path

COMMITS = "_commits"
KEYS = "_keys"


class VersionedTable:
    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = (root or table_path(spark, name)).rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{COMMITS}")
        except Exception as err:  # no commit yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def latest_path(self) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).select("path").first()
        return row["path"] if row else None

    def read(self) -> DataFrame | None:
        path = self.latest_path()
        return self.spark.read.parquet(path) if path else None

    def committed_keys(self) -> DataFrame | None:
        commits = self._commits()
        if commits is None:
            return None
        try:
            keys = self.spark.read.parquet(f"{self.root}/{KEYS}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return keys.join(commits.select("version"), "version", "left_semi").drop("version")

    def commit_and_read(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Commits ``df`` and reads the new version back with the schema it was written with."""
        return self.spark.read.schema(df.schema).parquet(self.commit(df, keys=keys))

    def commit(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        partition_by: list[str] | None = None,
        write: Callable[[DataFrame, str], None] | None = None,
    ) -> str:
        """Writes ``df`` (and ``keys``) as a new version, then publishes it.

        ``write`` replaces the default Parquet writer, e.g. for a CSV export.
        """
        version = time.time_ns()
        path = f"{self.root}/v{version}-{uuid.uuid4().hex[:8]}"
        if write is not None:
            write(df, path)
        else:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        if keys is not None:
            keys.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(
                f"{self.root}/{KEYS}"
            )
        log = self.spark.createDataFrame([(version, path)], "version long, path string")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        return path


def replace_table(spark: SparkSession, name: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Stores ``df`` as the new version of ``name`` and returns the stored rows."""
    return VersionedTable(spark, name, root).commit_and_read(df)
