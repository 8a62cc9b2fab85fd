"""The durable record of model requests: a restarted run asks only for what is missing.

The record is an append-only table with one row per answered request.  Open
requests are sent in waves of bounded size, and each wave is recorded before
the next one starts, so a run that stops loses at most one wave.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.operators.inference import SCORING_POLICY, RetryPolicy, generate
from callscore.session import table_path
from callscore.sources.store import VersionedTable

RECORD = "key string, task string, outcome string, reply string, attempts int, answered_at timestamp"
#: Requests sent before their answers are recorded.
WAVE = 10_000


class RequestRecord:
    """The answers of one run: ``key`` (the document), ``task``, ``outcome``, ``reply``, ``attempts``, ``answered_at``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, table_path(spark, name)

    def read(self, task: str) -> DataFrame:
        """All recorded answers for ``task``; none before the first request."""
        # Written without rows, so that the folder exists whatever happened before.
        self.spark.createDataFrame([], RECORD).coalesce(1).write.mode("ignore").parquet(self.path)
        return self.spark.read.schema(RECORD).parquet(self.path).where(F.col("task") == task)

    def answer(
        self,
        work: DataFrame,
        prompt: Column,
        task: str,
        backend: Callable[[], object],
        tasks: int | None = None,
        requests_per_second: float | None = None,
        wave: int = WAVE,
        policy: RetryPolicy = SCORING_POLICY,
    ) -> DataFrame:
        """Sends one request for every ``key`` of ``work`` that has no recorded answer, and returns all answers.

        The prompts are stored first, by wave, so that a wave reads only its
        own.  Rows that repeat a key count once.  ``requests_per_second``
        holds for all tasks together.
        """
        missing = work.join(self.read(task).select("key"), "key", "left_anti")
        prompts = missing.select("key", prompt.alias("prompt")).groupBy("key").agg(F.min("prompt").alias("prompt"))
        waves = -(-missing.select("key").distinct().count() // wave)
        if waves:
            number = F.pmod(F.xxhash64("key"), F.lit(waves))
            staged = VersionedTable(self.spark, f"{self.name}-prompts").commit(prompts.withColumn("wave", number), partition_by=["wave"])
            for k in range(waves):
                one = self.spark.read.parquet(staged).where(F.col("wave") == k).drop("wave")
                answers = generate(one, "prompt", backend, policy, tasks, requests_per_second)
                answers.select("key", F.lit(task).alias("task"), F.col("status").alias("outcome"), "reply", "attempts",
                               F.current_timestamp().alias("answered_at")).write.mode("append").parquet(self.path)
        return self.read(task)
