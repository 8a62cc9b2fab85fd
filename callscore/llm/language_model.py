"""Scores texts with a word model learnt from the corpus: a weighted backoff automaton.

States are the words seen so far last, and the start of a text.  An arc for
the next word exists where training texts have the pair; otherwise the
failure arc leads to the state without context, which knows every word.  Both
kinds of weight come from one smoothed estimate, so the probabilities after
any state add up to one.

The model is never held whole.  Each chunk of texts asks for the counts of
its own words and pairs, as sorted hashes cut into buckets; the tasks of the
buckets add up what all chunks have counted and answer each chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.llm.storage import stored
from callscore.llm.words import WHITE_SPACE, chain, find_words, row_bounds, text_slices
from callscore.sources.tables import read_table

#: Text of a chunk, and words and pairs that one bucket adds up.
CHUNK_BYTES, BUCKET_ENTRIES = 8 << 20, 2_000_000
#: Text hashed, and words weighed, in one step within a chunk; a step's arrays take many times their space.
STEP_BYTES, STEP_WORDS = 1 << 20, 1 << 17
#: Weight of the estimate without context, as if so many words had been seen in it.
PRIOR = 100.0
END = np.uint64(0x2545F4914F6CDD1D)
START = np.uint64(0x9E6C63D0876A9A47)

CHUNK = "chunk string, doc_ids array<{id}>, training binary, lengths binary, words binary, sequence binary, tokens long, entries long"
OUTPUT = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    values = values[order]
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return values[first], place


def _hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, each text closed by the end token, and their number per text."""
    tokens, lengths = [], []
    for part in text_slices(batch, "text", STEP_BYTES):
        found = find_words(part.column("text"), WHITE_SPACE)
        words = np.diff(row_bounds(found.row, part.num_rows))
        tokens.append(np.insert(found.hash, np.cumsum(words), END))
        lengths.append((words + 1).astype(np.int32))
    return np.concatenate(tokens), np.concatenate(lengths)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in the sorted list of the chunk's distinct words."""
    for batch in (part for whole in batches for part in text_slices(whole, "text", CHUNK_BYTES)):
        tokens, lengths = _hashed(batch)
        words, sequence = _distinct(tokens)
        training = np.array(batch.column("training").to_pylist(), np.uint8)
        own = int(lengths[training > 0].sum(dtype=np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.schema.field("doc_id").type)),
             *(pa.array([x.tobytes()], pa.binary()) for x in (training, lengths, words, sequence)),
             pa.array([own], pa.int64()), pa.array([len(words) + len(tokens)], pa.int64())],
            ["chunk", "doc_ids", "training", "lengths", "words", "sequence", "tokens", "entries"])


class _Chunk:
    """A stored chunk, with its distinct words and pairs in the order in which their counts are asked for."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.doc_ids = batch.column("doc_ids")[row].values
        self.training, self.lengths, self.words, self.sequence = (
            np.frombuffer(batch.column(name)[row].as_buffer(), kind)
            for name, kind in (("training", np.uint8), ("lengths", np.int32), ("words", np.uint64), ("sequence", np.int32)))
        self.end = np.cumsum(self.lengths, dtype=np.int64)
        self.begin = self.end - self.lengths
        hashes = self.words[self.sequence]
        before = np.roll(hashes, 1)
        before[self.begin] = START
        self.pairs, self.pair = _distinct(chain(before, hashes))

    def cuts(self, values: np.ndarray, buckets: int) -> np.ndarray:
        """Where each bucket begins in sorted hashes: a bucket is a range of hashes."""
        width = (1 << 64) // buckets + 1
        return np.searchsorted(values, np.array([k * width for k in range(buckets)], np.uint64)).tolist() + [len(values)]


def _ask(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row)
                learnt = np.repeat(chunk.training > 0, chunk.lengths)
                counted = [np.bincount(places[learnt], minlength=len(values)).astype(np.uint32)
                           for places, values in ((chunk.sequence, chunk.words), (chunk.pair, chunk.pairs))]
                cuts = [chunk.cuts(values, buckets) for values in (chunk.words, chunk.pairs)]
                for k in range(buckets):
                    parts = [values[cut[k] : cut[k + 1]].tobytes() for cut, own in zip(cuts, zip((chunk.words, chunk.pairs), counted)) for values in own]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("chunk").slice(row, 1), pa.array([k], pa.int32()), *(pa.array([part], pa.binary()) for part in parts)],
                        ["chunk", "bucket", "words", "word_counts", "pairs", "pair_counts"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Answers each chunk of a bucket with the counts over all chunks, in the order in which it asked.

    Counts are exact up to 16 million and have 24 significant bits beyond.
    """
    out = {"chunk": table.column("chunk").to_pylist(), "bucket": table.column("bucket").to_pylist()}
    for kind in ("word", "pair"):
        hashes, counts = ([np.frombuffer(x.as_buffer(), dtype) for x in table.column(name)]
                          for name, dtype in ((f"{kind}s", np.uint64), (f"{kind}_counts", np.uint32)))
        ends = np.cumsum([len(x) for x in hashes])
        values, place = _distinct(np.concatenate(hashes))
        total = np.bincount(place, np.concatenate(counts), len(values))
        out[f"{kind}_totals"] = [x.tobytes() for x in np.split(total.astype(np.float32)[place], ends[:-1])]
        if kind == "word":
            out["distinct"] = [int((total > 0).sum())] + [0] * (len(hashes) - 1)
    return pa.table(out, pa.schema([("chunk", pa.string()), ("bucket", pa.int32()), ("word_totals", pa.binary()),
                                    ("pair_totals", pa.binary()), ("distinct", pa.int64())]))


def _traverse(total: int, distinct: int):
    """Walks each text from the start state to its end and sums the weights of the arcs taken."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch, row)
                answers = sorted(batch.column("answers")[row], key=lambda x: x["bucket"].as_py())
                word, pair = (np.concatenate([np.frombuffer(x[name].as_buffer(), np.float32) for x in answers])
                              for name in ("word_totals", "pair_totals"))
                closed = float(word[np.searchsorted(chunk.words, END)])
                first = 0
                while first < len(chunk.lengths):
                    last = max(first + 1, int(np.searchsorted(chunk.end, chunk.begin[first] + STEP_WORDS, "right")))
                    start, stop, begin = chunk.begin[first], chunk.end[last - 1], chunk.begin[first:last] - chunk.begin[first]
                    seen = word[chunk.sequence[start:stop]].astype(np.float64)
                    free = (seen + 0.1) / (total + 0.1 * (distinct + 1))  # arcs of the state without context
                    state = np.roll(seen, 1)  # how often training texts left the present state
                    state[begin] = closed
                    arc = pair[chunk.pair[start:stop]].astype(np.float64)
                    weight = np.where(arc > 0, np.log10((arc + PRIOR * free) / (state + PRIOR)),
                                      np.log10(PRIOR / (state + PRIOR)) + np.log10(free))
                    sums = [np.add.reduceat(x, begin) for x in ((seen > 0).astype(np.int64), np.log10(free), weight)]
                    yield pa.RecordBatch.from_arrays(
                        [chunk.doc_ids.slice(first, last - first), pa.array(chunk.lengths[first:last], pa.int64()), pa.array(sums[0]),
                         pa.array([total] * (last - first), pa.int64()), pa.array(sums[1]), pa.array(sums[2])],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
                    first = last
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of texts under a model of all rows of ``docs`` that are marked as ``training``.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``training``; other
    columns are ignored.  Tokens are words split at ASCII white space, A-Z
    counting as a-z, and one end per text; a null text is empty.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (each word by its own smoothed
    frequency) and ``score`` (by the automaton), a row per input row.
    """
    own = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce("training", F.lit(False)).alias("training"))
    kind = own.schema["doc_id"].dataType.simpleString()
    chunks = stored(own.mapInArrow(_chunks, CHUNK.format(id=kind)), "chunks")
    total, entries = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("entries"), F.lit(0))).first()
    asked = chunks.mapInArrow(_ask(-(-entries // BUCKET_ENTRIES) or 1), "chunk string, bucket int, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = stored(asked.groupBy("bucket").applyInArrow(
        _add_up, "chunk string, bucket int, word_totals binary, pair_totals binary, distinct long"), "answers")
    distinct = answers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    by_chunk = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "word_totals", "pair_totals")).alias("answers"))
    return chunks.join(by_chunk, "chunk").mapInArrow(_traverse(total, distinct), f"doc_id {kind}, {OUTPUT}")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; the rest, chosen by id, is held out."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 10
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"]).withColumn("training", remainder != 0)
    scores = score_texts(docs)
    return scores.select("doc_id", (remainder == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
