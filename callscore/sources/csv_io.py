"""CSV exchange with the review tool.

The score table goes out as a ';'-separated file with Norwegian headers; the
review log as the older ','-separated format.  Both are written as one file
in row order and read back to check that every value survives: quotes,
commas, newlines, leading spaces, backslashes and non-ASCII characters.

CSV options that matter: quotes are escaped by doubling them, white space
is never trimmed, every string field is read as a string and cast by header
name (an explicit CSV schema would bind by position instead), and files are
read with ``multiLine`` so quoted newlines stay inside their field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.operators.ordering import number_rows
from callscore.session import checkpoint_dir
from callscore.sources.store import VersionedTable
from callscore.rubric import DRIVERS, NORWEGIAN_NAMES, PATH_CSV_HEADER, REVIEW_CSV_HEADERS, STABILITY_CSV_HEADER

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def score_csv_headers(drivers: tuple[str, ...] = DRIVERS) -> dict[str, str]:
    """English column name to CSV header, in file order."""
    headers = {"doc_path": PATH_CSV_HEADER}
    headers.update({d: NORWEGIAN_NAMES[d] for d in drivers})
    headers["stability"] = STABILITY_CSV_HEADER
    return headers


def rubric_csv_headers(rubric: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> dict[str, str]:
    """English column name to CSV header, with the names from the rubric table.

    The rubric table is configuration, one row per category, so collecting
    its names is bounded.  Stability is written under its own score-file
    header; a category missing from the table fails the export.
    """
    wanted = (*drivers, "stability")
    rows = rubric.where(F.col("category").isin(*wanted)).select("category", "header_no").limit(4 * len(wanted)).collect()
    names: dict[str, str] = {}
    for row in rows:
        if row["category"] in names:
            raise ValueError(f"category {row['category']!r} appears twice in the rubric")
        names[row["category"]] = row["header_no"]
    missing = [c for c in wanted if not names.get(c)]
    if missing:
        raise ValueError(f"the rubric has no header for {missing}")
    headers = {"doc_path": PATH_CSV_HEADER}
    headers.update({d: names[d] for d in drivers})
    headers["stability"] = STABILITY_CSV_HEADER
    return headers


def write_single_csv(spark: SparkSession, df: DataFrame, root: str, order_by: str, sep: str) -> str:
    """Publishes ``df`` in ``order_by`` order as one CSV file, the new current version below ``root``.

    The file is written into a fresh folder and becomes current only once
    complete; the previous export stays in its own folder.  Rows are sorted
    by all executors and checkpointed range by range, so the single task
    that writes the file does no sorting.  Returns the folder holding the
    file.
    """

    def write(frame: DataFrame, path: str) -> None:
        # Sort in parallel and keep the sorted ranges, in order, in the shared
        # checkpoint folder; the one writing task then only streams them out.
        checkpoint_dir(spark)
        ordered = frame.orderBy(order_by).checkpoint(eager=True)
        ordered.drop(order_by).coalesce(1).write.mode("errorifexists").options(**WRITE_OPTIONS).option("sep", sep).csv(path)

    return VersionedTable(spark, "csv", root=root).commit(df, write=write)


def read_csv(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """All fields as strings, in file order, with ``row`` = 1, 2, ... in that order.

    A file read with multiLine is one partition, so the generated id follows
    file order.
    """
    df = spark.read.options(**READ_OPTIONS).option("sep", sep).csv(path)
    return df.withColumn("row", F.monotonically_increasing_id() + F.lit(1))


def _check_round_trip(source: DataFrame, back: DataFrame, columns: list[str]) -> None:
    joined = source.alias("s").join(back.alias("b"), "row", "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}"))
    if not joined.where(~same).isEmpty():
        raise ValueError("CSV round trip changed values")


def publish_score_csv(spark: SparkSession, scores: DataFrame, path: str, drivers: tuple[str, ...] = DRIVERS,
                      headers: dict[str, str] | None = None) -> DataFrame:
    """Writes the score table as ';'-CSV in seq order; returns the rows read back with their seq."""
    headers = headers or score_csv_headers(drivers)
    names = list(headers)
    out = scores.select("seq", *[F.col(c).alias(headers[c]) for c in names])
    written = write_single_csv(spark, out, path, "seq", ";")
    back = read_csv(spark, written, ";")
    back = back.select("row", *[
        (F.col(headers[c]) if c == "doc_path" else F.col(headers[c]).cast("long")).alias(c) for c in names
    ])
    source = number_rows(scores.select("seq", *names), "seq", name="row")
    _check_round_trip(source, back, names)
    return source.select("row", "seq").join(back, "row").select("seq", *names)


def current_csv(spark: SparkSession, root: str) -> str:
    """Folder of the current export below ``root``."""
    path = VersionedTable(spark, "csv", root=root).latest_path()
    if path is None:
        raise FileNotFoundError(f"no CSV published below {root}")
    return path


SCORE_TABLE_SCHEMA = "seq long, doc_path string, " + ", ".join(f"{c} long" for c in (*DRIVERS, "stability"))
REVIEW_TABLE_SCHEMA = "seq long, doc_path string, category string, model_score long, human_score long, comment string"


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def read_score_csv(spark: SparkSession, path: str, drivers: tuple[str, ...] = DRIVERS, missing: str = "error") -> DataFrame:
    """Reads a score CSV file or folder by header name; both stability headers are accepted.

    ``missing="empty"`` turns a missing file into an empty score table, as
    the review tool expects; the default raises.
    """
    try:
        back = read_csv(spark, path, ";")
        back.schema
    except Exception as err:
        if missing == "empty" and _missing(err):
            return spark.createDataFrame([], SCORE_TABLE_SCHEMA)
        raise
    stability = STABILITY_CSV_HEADER if STABILITY_CSV_HEADER in back.columns else NORWEGIAN_NAMES["stability"]
    lost = [name for name in (PATH_CSV_HEADER, *(NORWEGIAN_NAMES[d] for d in drivers), stability) if name not in back.columns]
    if lost:
        raise ValueError(f"the score file {path} has no column {', '.join(lost)}")
    return back.select(
        F.col("row").alias("seq"),
        F.col(PATH_CSV_HEADER).alias("doc_path"),
        *[F.col(NORWEGIAN_NAMES[d]).cast("long").alias(d) for d in drivers],
        F.col(stability).cast("long").alias("stability"),
    )


def export_review_log_csv(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Writes the log as ','-CSV with Norwegian headers and category names, in seq order.

    Returns what reading the file back gives, with each row's seq; a null
    comment comes back as ''.
    """
    path_h, cat_h, model_h, human_h, comment_h = REVIEW_CSV_HEADERS
    names = F.create_map(*[F.lit(x) for kv in NORWEGIAN_NAMES.items() for x in kv])
    out = log.select(
        "seq",
        F.col("doc_path").alias(path_h),
        F.element_at(names, F.col("category")).alias(cat_h),
        F.col("model_score").alias(model_h),
        F.col("human_score").alias(human_h),
        F.col("comment").alias(comment_h),
    )
    written = write_single_csv(spark, out, path, "seq", ",")
    back = read_csv(spark, written, ",").select(
        "row",
        F.col(path_h),
        F.col(cat_h),
        F.col(model_h).cast("long").alias(model_h),
        F.col(human_h).cast("long").alias(human_h),
        F.coalesce(F.col(comment_h), F.lit("")).alias(comment_h),
    )
    source = number_rows(out.withColumn(comment_h, F.coalesce(F.col(comment_h), F.lit(""))), "seq", name="row")
    _check_round_trip(source, back, list(REVIEW_CSV_HEADERS))
    return source.select("row", "seq").join(back, "row").select("seq", *REVIEW_CSV_HEADERS)


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an older-format review log; a missing comment column becomes ''.

    A missing file is an empty log with the log's columns.
    """
    try:
        back = read_csv(spark, path, ",")
        back.schema
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], REVIEW_TABLE_SCHEMA)
        raise
    path_h, cat_h, model_h, human_h, comment_h = REVIEW_CSV_HEADERS
    english = F.create_map(*[F.lit(x) for k, v in NORWEGIAN_NAMES.items() for x in (v, k)])
    comment = F.coalesce(F.col(comment_h), F.lit("")) if comment_h in back.columns else F.lit("")
    return back.select(
        F.col("row").alias("seq"),
        F.col(path_h).alias("doc_path"),
        F.coalesce(F.element_at(english, F.col(cat_h)), F.col(cat_h)).alias("category"),
        F.col(model_h).cast("long").alias("model_score"),
        F.col(human_h).cast("long").alias("human_score"),
        comment.alias("comment"),
    )
