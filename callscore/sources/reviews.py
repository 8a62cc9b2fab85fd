"""The stored review log: appended to, never updated, reset by starting anew.

The log is a versioned table whose latest version is the current log.
Appends add files to that version's folder; a reset publishes a new, empty
version.  Nothing is ever deleted, so an earlier log stays readable as
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscore.sources.store import VersionedTable


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def review_log_store(spark: SparkSession, root: str | None = None) -> VersionedTable:
    return VersionedTable(spark, "review_log", root)


def read_review_log(spark: SparkSession, schema: StructType, root: str | None = None) -> DataFrame:
    """The current stored log; an empty table of ``schema`` when none exists."""
    stored = review_log_store(spark, root).read()
    return stored if stored is not None else _empty(spark, schema)


def seed_review_log(spark: SparkSession, log: DataFrame, root: str | None = None) -> None:
    """Starts the stored log with the rows of ``log``, unless there is a stored log already."""
    store = review_log_store(spark, root)
    if store.latest_path() is None:
        store.commit(log)


def append_review_rows(
    spark: SparkSession, rows: DataFrame, root: str | None = None, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Appends the answers, by submission and category, that the stored log does not hold yet.

    A rerun after a stop adds what the stopped append left out and nothing
    else, so every submission ends up in the log whole and once.  If the log
    already uses one of the new ``seq`` values, as it may when a submission
    with a lower id comes later, the new rows are numbered on from its end.
    ``id_range``
    (lowest, highest submission id of ``rows``) limits that check to the
    log's rows in the range, which Parquet statistics find without reading
    the rest of the log.
    """
    store = review_log_store(spark, root)
    path = store.latest_path()
    if path is None:
        path = store.commit(rows.limit(0))
    log = spark.read.parquet(path)
    logged = log.where(F.col("submission_id").isNotNull())
    if id_range is not None:
        logged = logged.where(F.col("submission_id").between(*id_range))
    logged = logged.select("submission_id", "category").distinct()
    new = rows.join(logged, ["submission_id", "category"], "left_anti").select(*rows.columns)
    first = new.agg(F.min("seq")).first()[0]
    if first is not None and not log.where(F.col("seq") >= first).join(new, "seq", "left_semi").isEmpty():
        last = log.agg(F.max("seq")).first()[0]
        new = new.withColumn("seq", F.col("seq") + F.lit(last - first + 1))
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def reset_review_log(spark: SparkSession, schema: StructType, root: str | None = None) -> DataFrame:
    """Starts an empty log with ``schema``; harmless to repeat or to run without a log."""
    path = review_log_store(spark, root).commit(_empty(spark, schema))
    return spark.read.schema(schema).parquet(path)
