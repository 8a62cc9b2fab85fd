"""Byte-level BPE for long texts: overlapping chunks are encoded in parallel and stitched.

A long text is cut into chunks that reach a little into their successor.
Each chunk is split into words on its own, from its first character on.  That
start may lie inside a word, but the split looks only forward: once two
streams of words share a boundary, they agree from there on.  A chunk
therefore also splits the beginning of its successor, hands over at the first
boundary that both streams share, and the successor drops what lies before it.
Where a single word fills the whole overlap, the text is encoded in one piece.

Decoding joins the bytes that the ids stand for.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscore.llm.byte_pairs import CLASSES, WORD, common_ranges
from callscore.llm.merges import MergeAutomaton, WordTable
from callscore.llm.storage import stored
from callscore.llm.words import text_slices
from callscore.sources.tables import read_table

#: Characters of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: The split looks at most so many characters past the end of a word.
LOOK_AHEAD = 2
#: Ends the words that are encoded together; bytes are spelled as the characters below it.
BREAK = "Ā"


def halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens whose merge gives ``token``, or None if the merges never build it."""
    parts = [token[k : k + 1] for k in range(len(token))]
    while len(parts) > 2:
        rank, k = min((ranks.get(parts[k] + parts[k + 1], len(ranks)), k) for k in range(len(parts) - 1))
        if rank >= ranks[token]:
            return None
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts[0], parts[1]


class RankEncoder:
    """Encoder and decoder for a vocabulary given as the rank of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.source, self.ranks = ranks, {token.decode("latin-1"): rank for token, rank in ranks.items()}
        spelled = {rank: token for token, rank in ranks.items()}
        self.labels = pa.array([spelled.get(rank, b"") for rank in range(max(spelled) + 1)], pa.large_binary())
        self.rare, self.word = re.compile("[\U00010000-\U0010ffff]"), regex.compile(WORD.format(*CLASSES))
        self.common_word = re.compile(WORD.format(*map(common_ranges, CLASSES)))
        self.table = WordTable(self._encode_words)

    @cached_property
    def automaton(self) -> MergeAutomaton:
        """Built on first use: decoding needs the labels alone."""
        built = {token: pair for token in self.source if len(token) > 1 and (pair := halves(token, self.source))}
        parts = {token.decode("latin-1"): tuple(half.decode("latin-1") for half in pair) for token, pair in built.items()}
        signs = [sign for sign in self.ranks if len(sign) == 1]
        return MergeAutomaton(signs, parts, lambda left, right: self.ranks.get(left + right))

    @cached_property
    def numbers(self) -> list[int]:
        """The id of each of the automaton's tokens."""
        return [self.ranks[token] for token in self.automaton.tokens]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes, values, end = [], [], -1
        spelled = [word.encode().decode("latin-1") for word in words]
        last, _ = self.automaton.prefixes(BREAK.join(spelled))
        for signs in spelled:
            start, end = end + 1, end + 1 + len(signs)
            place, path = end, []
            if signs in self.ranks:
                place, path = start, [self.ranks[signs]]
            while place > start:
                path.append(self.numbers[last[place]])
                place -= self.automaton.sizes[last[place]]
            sizes.append(len(path)), values.extend(reversed(path))
        return np.array(sizes, np.int64), np.array(values, np.int32)

    def words(self, text: str) -> list[str]:
        """The words of a text, which together are the whole text."""
        return (self.word if self.rare.search(text) else self.common_word).findall(text)

    def encode(self, words: list[list[str]]) -> tuple[np.ndarray, pa.ListArray]:
        """The number of ids of every word, and the ids of each list of words."""
        sizes, ids = self.table(list(chain.from_iterable(words)))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, words)])]
        return sizes, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        spelled = self.labels.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], pc.binary_length(spelled).to_numpy(zero_copy_only=False).cumsum()])
        ends = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int64)
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), spelled.buffers()[2]])
        return joined.cast(pa.binary())


def hand_over(encoder: RankEncoder, text: str, words: list[str], size: int) -> int | None:
    """Where a chunk of ``size`` characters, followed by its overlap, can pass on to its successor.

    The place is counted from the successor's beginning; None if no boundary
    is shared within the overlap.
    """
    own = set(accumulate(map(len, words)))
    following = accumulate(map(len, encoder.words(text[size:])), initial=0)
    return next((place for place in following if size + place in own and size + place + LOOK_AHEAD < len(text)), None)


def _encoder(sent: dict) -> RankEncoder:
    """The encoder for ranks sent to the tasks, with the tables of earlier tasks of the same process."""
    if "encoder" not in sent:
        sent["encoder"] = RankEncoder(sent["ranks"])
    return sent["encoder"]


def _cut(size: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 20)):
            for k, text in enumerate(batch.column("text").to_pylist()):
                starts = range(0, len(text), size)
                row = batch.slice(k, 1).select(["row", "doc_id"]).take(pa.array([0] * len(starts)))
                yield pa.RecordBatch.from_arrays(
                    [*row.columns, pa.array(range(len(starts)), pa.int32()), pa.array([min(size, len(text) - start) for start in starts], pa.int32()),
                     pa.array([text[start : start + size + overlap] for start in starts], pa.string())],
                    ["row", "doc_id", "chunk", "size", "text"])
    return run


def _encode_chunks(sent, overlap: int):
    """Ids of each chunk up to where its successor takes over, and how many of them end before each early boundary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 20)):
            handed, kept = [], []
            for text, size in zip(batch.column("text").to_pylist(), batch.column("size").to_pylist()):
                words = encoder.words(text)
                at = hand_over(encoder, text, words, size) if len(text) > size else None
                handed.append(at if len(text) > size else -1)
                if at is not None:
                    words = words[: sum(1 for end in accumulate(map(len, words)) if end <= size + at)]
                kept.append(words)
            sizes, ids = encoder.encode(kept)
            places, counts, first = [], [], 0
            for words in kept:
                ends = [0, *(end for end in accumulate(map(len, words)) if end <= overlap)]
                places.append(ends)
                counts.append(list(accumulate(sizes[first : first + len(ends) - 1].tolist(), initial=0)))
                first += len(words)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["row", "doc_id", "chunk"]).columns, pa.array(handed, pa.int32()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32())), ids], ["row", "doc_id", "chunk", "handed", "places", "counts", "ids"])
    return run


def _encode_whole(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 20)):
            _, ids = encoder.encode([encoder.words(text or "") for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])
    return run


def encode_long_texts(docs: DataFrame, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` (``doc_id`` and ``text``; other columns are ignored) as ``doc_id`` and ``ids``, an array of int.

    Null and empty texts give an empty array; there is a row per input row,
    whether ids repeat or not.  Texts of more than ``chunk`` characters are
    dealt over the tasks chunk by chunk; ``overlap`` is less than ``chunk``.
    """
    sent = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    own = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()
    short = own.where(F.coalesce(F.length("text"), F.lit(0)) <= chunk)

    long = own.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    cut = long.mapInArrow(_cut(chunk, overlap), f"row long, doc_id {kind}, chunk int, size int, text string")
    # Stored, since row numbers may change when a task runs again.
    chunks = stored(cut.repartition("row", "chunk"), "chunks")
    encoded = stored(chunks.mapInArrow(
        _encode_chunks(sent, overlap),
        f"row long, doc_id {kind}, chunk int, handed int, places array<int>, counts array<int>, ids array<int>"), "encoded")

    unshared = encoded.where("handed is null").select("row").distinct()
    body = F.struct("chunk", F.expr("substring(text, 1, size)").alias("text"))
    whole = chunks.join(unshared, "row", "left_semi").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.concat_ws("", F.array_sort(F.collect_list(body))["text"]).alias("text"))

    taken = F.coalesce(F.lag("handed").over(Window.partitionBy("row").orderBy("chunk")), F.lit(0))
    parts = encoded.join(unshared, "row", "left_anti").withColumn("taken", taken)
    dropped = F.element_at("counts", F.array_position("places", F.col("taken")).cast("int"))
    rest = F.slice("ids", dropped + 1, F.size("ids"))
    joined = parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(
        F.array_sort(F.collect_list(F.struct("chunk", rest.alias("ids"))))["ids"]).alias("ids"))
    return short.unionByName(whole.select("doc_id", "text")).mapInArrow(
        _encode_whole(sent), f"doc_id {kind}, ids array<int>").unionByName(joined.select("doc_id", "ids"))


def decode_bytes(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids``) with the column ``bytes`` that the ids stand for; null ids give no bytes."""
    sent = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*batch.columns, encoder.decode(batch.column("ids"))], ["doc_id", "ids", "bytes"])

    own = encoded.select("doc_id", "ids")
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, ids array<int>, bytes binary")


def read_ranks(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> dict[bytes, int]:
    """Ranks of all tokens from a file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def byte_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = read_ranks()
    round_trip = decode_bytes(encode_long_texts(read_table(spark, base_dir, "documents", ["doc_id", "text"]), ranks), ranks)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return round_trip.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                             F.sha2("bytes", 256).alias("decoded_sha256"))
