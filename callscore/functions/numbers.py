"""Reading scores out of free-text model replies.

A number is a maximal run of ASCII digits, negative when a '-' directly
precedes it.  Nothing else is a sign: '+2' reads as 2, a Unicode minus
(U+2212) is ignored, '1-2' reads as 1 and -2, '1.5' as 1 and 5.  A value
beyond the 64-bit range reads as 0, as does a reply without any number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"-?[0-9]+"


def reply_numbers(reply: Column) -> Column:
    """All numbers of a reply in order, as array<bigint>; empty for null."""
    found = F.regexp_extract_all(F.coalesce(reply, F.lit("")), F.lit(NUMBER_PATTERN), 0)
    return F.transform(found, lambda s: F.coalesce(s.try_cast("long"), F.lit(0).cast("long")))


def first_number(numbers: Column) -> Column:
    """First value of a number array, 0 when it is empty."""
    return F.coalesce(F.get(numbers, 0), F.lit(0).cast("long"))


def padded_vector(numbers: Column, k: int = 7) -> Column:
    """The first k numbers, padded on the right with zeros to exactly k."""
    zeros = F.array_repeat(F.lit(0).cast("long"), k)
    return F.slice(F.concat(numbers, zeros), 1, k)


def within(value: Column, low: int = -2, high: int = 2) -> Column:
    return value.between(low, high)


def all_within(values: Column, low: int = -2, high: int = 2) -> Column:
    return F.forall(values, lambda v: v.between(low, high))
