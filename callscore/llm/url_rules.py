"""Allows or blocks URLs by rules on hosts and paths.

The rules form a trie over reversed host labels, each node holding a trie over
path segments.  A rule fits its host with all subdomains, and every path that
starts with the rule's; of the rules that fit, the longest one decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.sources.tables import read_table

#: (verdict, host and path) of the rules for the pages table.
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Rules sent to the tasks at once.
PART_RULES = 500_000


class _Node:
    __slots__ = ("next", "ends", "paths")

    def __init__(self):
        self.next: dict[str, _Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}
        self.paths: _Node | None = None


def _length(rule: str) -> tuple[int, int]:
    """Orders rules that fit a URL: the longest wins, of two as long the one with the longer host."""
    return len(rule), len(rule.partition("/")[0])


class RuleTrie:
    """Finds the longest rule for a host and path."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root = _Node()
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.next.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *segments, last = (slash + path).split("/")
            for segment in segments:
                node = node.next.setdefault(segment, _Node())
            # The last segment may go on in the URL; of equal rules the first stays.
            node.ends.setdefault(last, (rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The (rule, verdict) of the longest rule that fits; of two as long, the one with the longer host."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            place = node.paths
            for segment in segments:
                if place is None:
                    break
                for end, found in place.ends.items():
                    if segment.startswith(end) and (best is None or _length(found[0]) > _length(best[0])):
                        best = found
                place = place.next.get(segment)
        return best


def _apply(rules: list[tuple[str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RuleTrie(rules)
        for batch in batches:
            best = zip(batch.column("rule").to_pylist(), batch.column("verdict").to_pylist())
            found = []
            for host, path, old in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), best):
                new = trie.find(host, path)
                found.append(new if new and (old[0] is None or _length(new[0]) > _length(old[0])) else old)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
                batch.schema.names)
    return run


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between the first ``://`` and the path, A-Z in lower case, and the path without query and fragment.

    Both are empty for a null URL and one without ``://``.
    """
    url = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` and its ``verdict`` for each row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  A URL
    that no rule fits has a null rule and the verdict ``otherwise``.
    """
    host, path = host_and_path(F.col("url"))
    nothing = F.lit(None).cast("string")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), nothing.alias("rule"), nothing.alias("verdict"))
    schema, rules = judged.schema, list(rules)
    for start in range(0, len(rules), PART_RULES):
        judged = judged.mapInArrow(_apply(rules[start : start + PART_RULES]), schema)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]), PAGE_RULES)
