"""Finds benchmark passages in training documents through an FM-index per shard.

The benchmark is cut into windows of consecutive words.  Each task indexes
its documents shard by shard, searches all windows at once, locates their
occurrences and merges them into spans.  Words that no benchmark item has
can't be part of an occurrence, so a shard's index holds only the runs of
benchmark words that are long enough for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.llm.fm_index import FMIndex
from callscore.llm.storage import stored
from callscore.llm.words import NOT_ALPHANUMERIC, find_words, row_bounds, text_slices
from callscore.sources.tables import read_table

#: Text of a benchmark part that is sent to the tasks at once.
PART_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
HITS = "n_words long, n_hit long, items array<string>, spans array<struct<first:long,last:long>>"


class Phrases(NamedTuple):
    """Windows of benchmark items as symbols 1, 2, ... of a sorted vocabulary of word hashes."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases(items: list[tuple[str, str]], size: int) -> Phrases:
    """All distinct windows of ``size`` words with the items that have them; a shorter item is one window."""
    words = find_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
    vocabulary = np.unique(words.hash)
    symbols = np.searchsorted(vocabulary, words.hash) + 1
    bounds, found = row_bounds(words.row, len(items)), {}
    for (name, _), first, last in zip(items, bounds[:-1], bounds[1:]):
        for k in range(first, max(first + 1, last - size + 1) if last > first else first):
            found.setdefault(tuple(symbols[k : min(k + size, last)].tolist()), set()).add(name)
    windows = np.zeros((len(found), size), np.int64)
    for k, window in enumerate(found):
        windows[k, : len(window)] = window
    return Phrases(vocabulary, windows, np.array([len(w) for w in found], np.int64), [sorted(x) for x in found.values()])


def occurrences(words: np.ndarray, row: np.ndarray, known: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Window numbers and the words where they begin, for all occurrences within single documents."""
    none = np.zeros(0, np.int64)
    if not len(words) or not len(known.lengths):
        return none, none
    at = np.minimum(np.searchsorted(known.vocabulary, words), len(known.vocabulary) - 1)
    symbol = np.where(known.vocabulary[at] == words, at + 1, 0)
    new_run = np.concatenate([[True], (row[1:] != row[:-1]) | ((symbol[1:] == 0) != (symbol[:-1] == 0))])
    starts = np.flatnonzero(new_run)
    sizes = np.diff(np.append(starts, len(words)))
    useful = (symbol[starts] > 0) & (sizes >= known.lengths.min())
    starts, sizes = starts[useful], sizes[useful]
    if not len(starts):
        return none, none
    # Each run is followed by a separator; source says which word a place of the text is.
    ends = np.cumsum(sizes + 1)
    source = np.repeat(starts - (ends - sizes - 1), sizes + 1) + np.arange(ends[-1])
    text = symbol[np.minimum(source, len(words) - 1)]
    text[ends - 1] = 0
    index = FMIndex(text)
    low, high = index.search(known.windows, known.lengths)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return window, source[index.locate(rows)]


def _find(known: Phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SHARD_BYTES)):
            words = find_words(batch.column("text"), NOT_ALPHANUMERIC)
            bounds = row_bounds(words.row, batch.num_rows)
            window, first = occurrences(words.hash, words.row, known)
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + known.lengths[window], -1)
            hit = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
            items, spans = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            by_document = np.unique(np.stack([words.row[first], window]), axis=1) if len(first) else np.zeros((2, 0), int)
            for row, w in by_document.T.tolist():
                items[row].extend(known.items[w])
            covered = np.diff(hit, prepend=0, append=hit[-1])  # word k is at place k + 1
            for row in np.unique(by_document[0]).tolist():
                own = np.concatenate([[0], covered[bounds[row] + 1 : bounds[row + 1] + 1], [0]])
                edges = np.flatnonzero(np.diff(own))
                spans[row] = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(hit[bounds[1:]] - hit[bounds[:-1]], pa.int64()),
                 pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                [*(c for c in batch.schema.names if c != "text"), "n_words", "n_hit", "items", "spans"])
    return run


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in parts of bounded size; only one is held at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    items = items.where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // PART_BYTES) or 1
    for k in range(count):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k) if count > 1 else items
        yield [tuple(row) for row in own.toLocalIterator()]


def _search(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Hits for each row of ``texts``, whose columns are ``document``, passed on as it is, and ``text``."""
    kind = texts.schema["document"].dataType.simpleString()
    first, *more = (phrases(part, window) for part in _parts(benchmark))
    if not more:
        return texts.mapInArrow(_find(first), f"document {kind}, {HITS}")
    # Spans of several parts may overlap, so their words are counted once.
    numbered = stored(texts.withColumn("row", F.monotonically_increasing_id()), "documents")
    found = [numbered.select("row", "text").mapInArrow(_find(part), f"row long, {HITS}") for part in (first, *more)]
    merged = reduce(DataFrame.union, found).groupBy("row").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("found"))
    spans = F.expr("""aggregate(found, cast(array() as array<struct<first:bigint,last:bigint>>), (done, s) ->
        if(size(done) > 0 and s.first <= element_at(done, -1).last + 1,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
                  'last', greatest(element_at(done, -1).last, s.last)))),
           concat(done, array(s))))""")
    merged = merged.select("row", "n_words", "items", spans.alias("spans"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return numbered.join(merged, "row").select("document", "n_words", hit.alias("n_hit"), "items", "spans")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Benchmark passages in the texts of ``docs``, a row per input row.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z counting as a-z.  An occurrence
    is ``window`` consecutive words of an item; an item with fewer words
    counts as a whole.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (ids found, sorted as strings), ``spans`` (merged occurrences as
    first and last word number from 0).  Null and empty texts have no words;
    items without id, text or words find nothing.
    """
    texts = docs.select(F.col("doc_id").alias("document"), F.col("text").cast("string").alias("text"))
    return _search(texts, benchmark, window).withColumnRenamed("document", "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs``, with all columns, without the documents that benchmark passages make up to a twentieth or more."""
    texts = docs.select(F.struct(*docs.columns).alias("document"), F.col("text").cast("string").alias("text"))
    return _search(texts, benchmark, window).where(~contaminated()).select("document.*")


def contaminated() -> F.Column:
    """Whether passages make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark table."""
    found = find_passages(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans")
