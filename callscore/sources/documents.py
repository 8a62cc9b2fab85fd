"""Documents as named UTF-8 text files.

Writing: each document becomes one file named by the base name of its path.
Names are checked first (none empty, none taken twice) in one distributed
pass that also counts the expected files and bytes.  Every executor then
writes its documents straight into a new version folder of the output,
through a Python data source whose driver-side commit compares the files and
bytes the tasks wrote with those totals; the version becomes the current one
only after that, so readers never see a half-written corpus and the
previous version stays intact.  Files are
written through PyArrow's file system layer, so the output may live on any
file system the cluster shares (HDFS, S3, a mounted volume).

Reading: one row per file with the whole content, file names from the
scan's metadata, '\\r\\n' unified to '\\n'.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from callscore.functions.text import utf8_bytes
from callscore.session import ship_library
from callscore.sources.store import VersionedTable

FORMAT_NAME = "callscore_named_files"


@dataclass
class WrittenFiles(WriterCommitMessage):
    count: int
    n_bytes: int


class NamedFilesWriter(DataSourceWriter):
    """Writes each row's ``text`` to ``<path>/<name>``.

    ``commit`` runs once all tasks have succeeded and compares the files and
    bytes the tasks report with the expected totals, when given; a mismatch
    fails the write, so the version is never published.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.expected = (
            (int(options["expected_files"]), int(options["expected_bytes"])) if "expected_files" in options else None
        )

    def write(self, iterator: Iterator) -> WrittenFiles:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(_uri(self.path))
        filesystem.create_dir(root, recursive=True)
        count = 0
        n_bytes = 0
        for row in iterator:
            data = (row["text"] or "").encode("utf-8")
            with filesystem.open_output_stream(f"{root}/{row['name']}") as out:
                out.write(data)
            count += 1
            n_bytes += len(data)
        return WrittenFiles(count, n_bytes)

    def commit(self, messages: list[WrittenFiles]) -> None:
        written = (sum(m.count for m in messages), sum(m.n_bytes for m in messages))
        if self.expected is not None and written != self.expected:
            raise RuntimeError(f"wrote {written[0]} files of {written[1]} bytes, expected {self.expected}")


class NamedFilesSource(DataSource):
    """Sink of (name string, text string) rows as one file per row."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return "name string, text string"

    def writer(self, schema: StructType, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options)


def document_names(docs: DataFrame) -> DataFrame:
    """doc_path, name (the part after the last '/' or '\\'), text and its UTF-8 bytes."""
    name = F.regexp_extract(F.col("doc_path"), r"([^/\\]*)$", 1)
    return docs.select("doc_path", name.alias("name"), "text", utf8_bytes(F.coalesce(F.col("text"), F.lit(""))).alias("bytes"))


def _check_names(named: DataFrame) -> tuple[int, int]:
    """Files and bytes to expect; raises when a name is unusable or taken twice.

    One pass: names are counted per name (a shuffle of names and sizes
    only), then totalled.
    """
    per_name = named.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    bad_name = (F.col("name") == "") | F.col("name").isin(".", "..")
    totals = per_name.agg(
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.count_if(bad_name).alias("bad"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    ).first()
    if totals["bad"]:
        raise ValueError("a document path has no file name")
    if totals["repeated"]:
        raise ValueError("two documents would be written to the same file")
    return int(totals["files"]), int(totals["bytes"])


def write_documents(spark: SparkSession, docs: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Publishes (doc_path, text) rows as one file each, named by the path's base name.

    All files are written into a fresh version folder below ``out_dir``,
    which becomes current only after every task succeeded and the written
    file count and bytes match the documents; a repeated or empty name fails
    the job before anything is written.  The text is written as is: no
    newline is added, and an empty text gives an empty file.  Returns the
    version folder and the rows doc_path, name, bytes.
    """
    ship_library()
    spark.dataSource.register(NamedFilesSource)
    named = document_names(docs)
    files, n_bytes = _check_names(named)

    def write(frame: DataFrame, path: str) -> None:
        (
            frame.select("name", "text").write.format(FORMAT_NAME).mode("append")
            .option("path", path).option("expected_files", str(files)).option("expected_bytes", str(n_bytes))
            .save()
        )

    folder = VersionedTable(spark, "documents", root=out_dir).commit(named, write=write)
    return folder, named.select("doc_path", "name", F.col("bytes").cast("long").alias("bytes"))


def current_documents_dir(spark: SparkSession, out_dir: str) -> str | None:
    return VersionedTable(spark, "documents", root=out_dir).latest_path()


def read_document_files(
    spark: SparkSession, folder: str, pattern: str = "*.txt", recursive: bool = False, unify_newlines: bool = True
) -> DataFrame:
    """One row per matching file: doc_path relative to ``folder``, text, n_bytes.

    Only files directly in ``folder`` are read unless ``recursive``.  Empty
    files and names starting with '_' or '.' are skipped by the scan.  With
    ``unify_newlines`` every '\\r\\n' becomes '\\n'.
    """
    reader = spark.read.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(folder, wholetext=True)
    root = folder.rstrip("/")
    file_path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    relative = F.regexp_replace(file_path, r"^(file:)?/*" + _escape(root.lstrip("/")) + "/", "")
    text = F.regexp_replace(F.col("value"), "\r\n", "\n") if unify_newlines else F.col("value")
    return df.select(relative.alias("doc_path"), text.alias("text")).withColumn("n_bytes", utf8_bytes(F.col("text")))


def _uri(path: str) -> str:
    """A URI PyArrow accepts for a Hadoop-style path ('file:/x', '/x' or 'scheme://...')."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        path = path[len("file:"):]
    return "file://" + path


def _escape(text: str) -> str:
    import re

    return re.escape(text)
