"""Scanning the segment dataset.

Segments are stored as Parquet, one row per spoken segment, optionally
partitioned by ``config`` and ``split``; filtering on those columns prunes
partitions or pushes down to the row-group statistics.  The audio payload is
never read: the scan requests only the text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.sources.tables import table_location

SEGMENT_COLUMNS = ["seg_id", "config", "split", "file_id", "transcription", "start_ts", "end_ts", "arrived_at"]


def read_segments(
    spark: SparkSession,
    base_dir: str,
    config: str | None = None,
    split: str | None = None,
    name: str = "speech_segments",
    fmt: str = "parquet",
) -> DataFrame:
    """Segments of one configuration and split (exact, case-sensitive), audio left out."""
    df = spark.read.format(fmt).load(table_location(base_dir, name) if fmt == "parquet" else f"{base_dir}/{name}")
    df = df.select(*[c for c in SEGMENT_COLUMNS if c in df.columns])
    if config is not None:
        df = df.where(F.col("config") == F.lit(config))
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    return df
