"""Column expressions for text: words, blanks, paths and dates.

Whitespace follows Python's ``str.split``: every Unicode white-space
character plus the separators U+001C..U+001F.  Java's ``(?U)\\s`` covers the
first group, so the separators are added to the class explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# One word: a maximal run of characters that are not white space.
WORD_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"
# Leading white space, for "starts with" checks that skip it.
LEADING_SPACE_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]*"
BYTE_ORDER_MARK = "\ufeff"


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def has_text(text: Column) -> Column:
    """True when the value is neither null nor the empty string."""
    return text.isNotNull() & (text != F.lit(""))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return ~F.coalesce(text.rlike(WORD_PATTERN), F.lit(False))


def normalize_path(path: Column) -> Column:
    """Turns every backslash into a forward slash."""
    return F.translate(path, "\\", "/")


def base_name(path: Column) -> Column:
    """Part after the last '/'; normalize the path first to split on '\\' too."""
    return F.substring_index(path, "/", -1)


def call_document_path(call_id: Column, folder: str = "transcripts", lang: str = "NO") -> Column:
    """Path of the translated document of one call."""
    return F.concat(F.lit(f"{folder}/transcript_{lang}_"), call_id, F.lit(".txt"))


def code_points(text: Column) -> Column:
    return F.length(text).cast("long")


def utf8_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, zone))
