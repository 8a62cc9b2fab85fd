"""Dense positions over a global order without a single-task window.

``row_number()`` over an unpartitioned window sorts every row in one task.
Here the order key is an integer that is unique within its ordering group,
so a bucket of ``width`` consecutive key values holds at most ``width``
rows.  Rows are numbered inside their bucket in parallel, and each bucket
adds the row count of all earlier buckets, taken from a small table with
one row per bucket.  By default the width is the square root of the key
range, so neither a bucket nor the bucket table exceeds about that many
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def number_rows(
    df: DataFrame,
    key: str,
    prefix: Sequence[str] = (),
    within: Sequence[str] = (),
    name: str = "position",
    width: int | None = None,
) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in the order (``prefix``..., ``key``).

    ``key`` must be an integer column, unique among rows with the same
    ``within`` and ``prefix`` values; ``prefix`` columns sort before it
    (ascending, false before true).  Numbering restarts for each ``within``
    group.
    """
    bucket = "__bucket"
    offset = "__offset"
    if width is None:
        span = F.max(F.col(key)) - F.min(F.col(key)) + F.lit(1)
        size = F.coalesce(F.greatest(F.lit(1), F.ceil(F.sqrt(span))), F.lit(1))
        step = df.agg(size.cast("long")).scalar()
    else:
        step = F.lit(width)
    tagged = df.withColumn(bucket, F.floor(F.col(key) / step))
    group = [*within, *prefix, bucket]
    counts = tagged.groupBy(*group).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = (
        Window.partitionBy(*within)
        .orderBy(*[F.col(c).asc() for c in (*prefix, bucket)])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*group, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias(offset))
    inner = Window.partitionBy(*group).orderBy(F.col(key).asc())
    return (
        tagged.join(offsets, group)
        .withColumn(name, (F.col(offset) + F.row_number().over(inner)).cast("long"))
        .drop(bucket, offset)
    )


def running_sums(
    df: DataFrame, key: str, columns: Sequence[str], suffix: str = "_to_date", width: int | None = None
) -> DataFrame:
    """Adds ``<column><suffix>``: the sum of ``column`` over all rows with key up to this row's.

    ``key`` must be an integer column, unique per row.  As in
    ``number_rows``, sums run inside buckets of ``width`` consecutive keys
    in parallel, and each bucket adds the totals of all earlier buckets from
    a table with one row per bucket; the width defaults to the square root
    of the key range.
    """
    bucket = "__bucket"
    if width is None:
        span = F.max(F.col(key)) - F.min(F.col(key)) + F.lit(1)
        step = df.agg(F.coalesce(F.greatest(F.lit(1), F.ceil(F.sqrt(span))), F.lit(1)).cast("long")).scalar()
    else:
        step = F.lit(width)
    tagged = df.withColumn(bucket, F.floor(F.col(key) / step))
    totals = tagged.groupBy(bucket).agg(*[F.sum(c).alias(f"__total_{i}") for i, c in enumerate(columns)])
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        bucket, *[F.coalesce(F.sum(f"__total_{i}").over(earlier), F.lit(0)).alias(f"__offset_{i}") for i in range(len(columns))]
    )
    inner = Window.partitionBy(bucket).orderBy(F.col(key).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(offsets, bucket)
    for i, c in enumerate(columns):
        out = out.withColumn(f"{c}{suffix}", F.col(f"__offset_{i}") + F.sum(c).over(inner))
    return out.drop(bucket, *[f"__offset_{i}" for i in range(len(columns))])
