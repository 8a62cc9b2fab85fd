"""Shared plumbing of the streaming jobs: sources, checkpoints and the feed clock.

Each streaming job keeps its checkpoint, sink and state below one folder of
the storage root, named after the job and its source folder, so a restart
with the same source resumes exactly where it stopped.

Event-time operators emit a window or session only once the watermark has
passed it.  Jobs never move the watermark beyond the data: what is still open
is added to their result from the feed, and a later run goes on with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from callscore.session import source_tag, table_path
from callscore.sources.tables import read_table, table_location


def job_root(spark: SparkSession, name: str, source_dir: str) -> str:
    return table_path(spark, f"streams/{name}-{source_tag(source_dir)}")


def _feed_files(name: str) -> str:
    return f"{{{name}.parquet,{name}-*.parquet}}"


def _feed(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table's files, now and later.

    A table that is a folder takes new files in that folder, a single file
    part files named ``<name>-<part>.parquet`` beside it.
    """
    location = table_location(base_dir, name)
    files = spark.read.parquet(location).inputFiles()
    if files and all(file.endswith(f"/{name}.parquet") for file in files):
        return base_dir, _feed_files(name)
    return location, "*.parquet"


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One service table as a file stream; each new file arrives as new rows."""
    folder, pattern = _feed(spark, base_dir, name)
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_feed(spark: SparkSession, base_dir: str, name: str, columns: list[str]) -> DataFrame:
    """The rows the stream of ``name`` has available now, read as a batch."""
    folder, pattern = _feed(spark, base_dir, name)
    schema = read_table(spark, base_dir, name).schema
    return spark.read.schema(schema).option("pathGlobFilter", pattern).parquet(folder).select(*columns)


def run_until_idle(writer: DataStreamWriter) -> None:
    """Processes everything available now, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
