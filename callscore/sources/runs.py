"""The runs table: metrics of each scoring run, partitioned by run_id.

Every write of a run adds a new ``version`` partition below its ``run_id``
partition; readers see only the latest version of each run, so rerunning a
run replaces exactly its rows and leaves other runs alone, without deleting
anything.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_id", "experiment", "metric", "value", "params", "artifact_path"]
# Partition columns are typed here: inferred from folder names, a run id such
# as "0042" would come back as the number 42.
RUN_SCHEMA = (
    "experiment string, metric string, value double, params map<string,string>, artifact_path string, "
    "run_id string, version long"
)


def _read(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(root)


def log_run(
    spark: SparkSession,
    metrics: DataFrame,
    root: str,
    run_id: str,
    experiment: str,
    artifact_path: str,
) -> DataFrame:
    """Appends one run's metric rows; ``metrics`` has metric, value and model_names.

    Returns the rows of this run as stored.
    """
    version = time.time_ns()
    rows = metrics.select(
        F.lit(run_id).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        "metric",
        F.col("value").cast("double").alias("value"),
        F.create_map(F.lit("model_name"), F.coalesce(F.col("model_names"), F.lit(""))).alias("params"),
        F.lit(artifact_path).alias("artifact_path"),
        F.lit(version).alias("version"),
    )
    rows.write.mode("append").partitionBy("run_id", "version").parquet(root)
    stored = _read(spark, root).where((F.col("run_id") == F.lit(run_id)) & (F.col("version") == F.lit(version)))
    return stored.select(*RUN_COLUMNS)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run's rows from its latest version."""
    runs = _read(spark, root)
    latest = runs.groupBy("run_id").agg(F.max("version").alias("version"))
    return runs.join(latest, ["run_id", "version"], "left_semi").select(*RUN_COLUMNS)


def run_history(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """All versions of one run, newest first."""
    w = Window.partitionBy("metric").orderBy(F.col("version").desc())
    return _read(spark, root).where(F.col("run_id") == run_id).withColumn("rank", F.row_number().over(w))
