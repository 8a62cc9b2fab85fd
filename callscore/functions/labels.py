"""Display labels for report tables and the review queue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscore.functions.text import base_name

# Marks in front of a file name in the review queue: reviewed, pending.
DONE_MARK = "✅ "
PENDING_MARK = "📄 "
CATEGORY_PREFIX = "Kategori: "


def decimal_label(value: Column, places: int = 2) -> Column:
    """Half-even rounding to ``places`` decimals, '.' as point, no grouping; '' for null."""
    text = F.regexp_replace(F.format_number(F.bround(value, places), places), ",", "")
    return F.coalesce(text, F.lit(""))


def signed_label(value: Column) -> Column:
    """'+k' above zero, '0' at zero, 'k' below, after half-even rounding; '' for null."""
    k = F.bround(value, 0).cast("long")
    return (
        F.when(k.isNull(), F.lit(""))
        .when(k > 0, F.concat(F.lit("+"), k.cast("string")))
        .otherwise(k.cast("string"))
    )


def percent_label(share: Column, places: int = 1) -> Column:
    """A share in 0..1 as a percent with ``places`` decimals, e.g. '63.9%'."""
    return F.concat(F.regexp_replace(F.format_number(F.bround(share * 100, places), places), ",", ""), F.lit("%"))


def thousands_label(count: Column) -> Column:
    """An integer with ',' between thousands, e.g. '1,239,189'."""
    return F.format_number(count.cast("long"), 0)


def category_label(name: Column) -> Column:
    return F.concat(F.lit(CATEGORY_PREFIX), name)


def polarity(mean: Column) -> Column:
    """'Negative' below zero; zero and null are 'Positive'."""
    return F.when(mean < 0, F.lit("Negative")).otherwise(F.lit("Positive"))


def file_label(path: Column, done: Column) -> Column:
    """Done or pending mark followed by the file's base name."""
    mark = F.when(done, F.lit(DONE_MARK)).otherwise(F.lit(PENDING_MARK))
    return F.concat(mark, base_name(path))
