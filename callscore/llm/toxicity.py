"""Toxic spans and document scores by a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words of toxic
documents are tagged toxic if their spelling, whole or from its start, occurs
clearly more often in toxic documents than in others; all words of other
documents are tagged clean.  The field learns from these tags, gives each word
its marginal probability by the forward-backward algorithm, line by line, and
the marginals of a document give its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.llm.words import NOT_ALPHANUMERIC, find_words, mix, text_bytes, text_slices
from callscore.sources.tables import read_table

#: Labelled documents of each kind to learn from, picked by a hash of their ids.
SAMPLE_DOCUMENTS = 1500
#: Characters learnt of each; from a longer text a stretch of this length, at a place picked by the text's hash.
SAMPLE_CHARACTERS = 16_384
#: Bytes of text that training works on at a time.
BLOCK_BYTES = 1 << 20
BUCKETS = 1 << 18
#: Bytes of the word beginnings that are features, besides the whole word.
BEGINNINGS = range(4, 13)
#: Twice the log-likelihood ratio from which on a spelling counts as toxic.
EVIDENCE = 40.0
STEPS, RATE, DECAY = 40, 0.5, 1e-6


class ToxicityModel(NamedTuple):
    """Weight of each feature for the toxic tag, transition weights between tags, and the score's weights."""

    weights: np.ndarray
    transitions: np.ndarray
    document: np.ndarray


class _Tokens(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    line: np.ndarray


def _tokens(texts: pa.Array) -> _Tokens:
    """Words of a batch with their hashed features; words of a line have its number."""
    words = find_words(texts, NOT_ALPHANUMERIC)
    raw, offsets = text_bytes(texts)
    lower = raw.astype(np.uint64)
    lower[(raw >= 65) & (raw <= 90)] += np.uint64(32)
    size, hashed = words.end - words.start, np.zeros(len(words.start), np.uint64)
    features = np.zeros((len(BEGINNINGS) + 1, len(size)), np.int32)
    features[0] = words.hash & np.uint64(BUCKETS - 1)
    for k in range(max(BEGINNINGS)):
        long = np.flatnonzero(size > k)
        hashed[long] = (hashed[long] + lower[words.start[long] + k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if k + 1 in BEGINNINGS:
            # Shorter words have the feature of bucket 0, which stays without weight.
            features[k + 2 - BEGINNINGS[0], long] = np.maximum(mix(hashed[long]) & np.uint64(BUCKETS - 1), np.uint64(1))
    breaks = np.flatnonzero(raw == 10)
    return _Tokens(words.row, words.start - offsets[words.row], words.end - offsets[words.row], features,
                   np.searchsorted(breaks, words.start) + words.row)


def _steps(line: np.ndarray) -> list[np.ndarray]:
    """Words at place 0, 1, 2, ... of their lines, longest lines first, so each step continues the first of the last."""
    if not len(line):
        return []
    starts = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    sizes = np.diff(np.append(starts, len(line)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    return [starts[: np.searchsorted(-sizes, -k, "left")] + k for k in range(sizes[0])]


def _forward_backward(score: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probability of the toxic tag for each word, and the expected number of each transition.

    A clean word has score 0.  Both passes keep the odds of toxic to clean, so nothing overflows.
    """
    moves = np.exp(transitions)
    emit = np.exp(np.clip(score, -30, 30))
    ahead, behind = np.zeros(len(score)), np.ones(len(score))
    for k, now in enumerate(steps):
        if k:
            odds = ahead[steps[k - 1][: len(now)]]
            ahead[now] = emit[now] * (moves[0, 1] + odds * moves[1, 1]) / (moves[0, 0] + odds * moves[1, 0])
        else:
            ahead[now] = emit[now]
    expected = np.zeros((2, 2))
    for k in range(len(steps) - 1, 0, -1):
        now, last = steps[k], steps[k - 1][: len(steps[k])]
        after = emit[now] * behind[now]
        behind[last] = (moves[1, 0] + moves[1, 1] * after) / (moves[0, 0] + moves[0, 1] * after)
        both = np.stack([np.full(len(now), moves[0, 0]), moves[0, 1] * after, moves[1, 0] * ahead[last], moves[1, 1] * ahead[last] * after])
        expected += (both / both.sum(axis=0)).sum(axis=1).reshape(2, 2)
    odds = ahead * behind
    return odds / (1 + odds), expected


def _summary(marginal: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """What a document's score is made of: a constant, the expected toxic words, their share, and the surest one."""
    expected, size, most = np.bincount(row, marginal, rows), np.bincount(row, minlength=rows), np.zeros(rows)
    np.maximum.at(most, row, marginal)
    return np.stack([np.ones(rows), np.log1p(expected), np.sqrt(expected / np.maximum(size, 1)), most], axis=1)


def _documents_with(tokens: _Tokens, toxic: np.ndarray) -> np.ndarray:
    """In how many toxic and in how many other documents each feature bucket occurs."""
    seen = np.unique(np.concatenate([tokens.row.astype(np.int64) * BUCKETS + f for f in tokens.features]))
    return np.stack([np.bincount((seen % BUCKETS)[side[seen // BUCKETS]], minlength=BUCKETS) for side in (toxic, ~toxic)])


def _toxic_spellings(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which feature buckets occur in toxic documents clearly more often than in others."""
    n = np.array([max(toxic.sum(), 1), max((~toxic).sum(), 1)], float)
    share, ratio = found.sum(axis=0) / n.sum(), np.zeros(BUCKETS)
    with np.errstate(divide="ignore", invalid="ignore"):
        for count, size in zip(found, n):
            for part, base in ((count / size, share), (1 - count / size, 1 - share)):
                ratio += np.where(part > 0, 2 * size * part * np.log(part / base), 0)
    ratio[0] = 0
    return (ratio >= EVIDENCE) & (found[0] / n[0] > 4 * found[1] / n[1])


class _Block(NamedTuple):
    """Some of the labelled documents: their words, the tags to learn and the order to visit the words in."""

    tokens: _Tokens
    tag: np.ndarray
    steps: list[np.ndarray]
    documents: int


def _blocks(texts: list[str], toxic: np.ndarray) -> list[_Block]:
    block = np.cumsum([len(text.encode()) for text in texts]) // BLOCK_BYTES
    ends = [*np.flatnonzero(np.diff(block)) + 1, len(texts)]
    parts = [slice(start, end) for start, end in zip([0, *ends], ends) if end > start]
    tokens = [_tokens(pa.array(texts[part], pa.string())) for part in parts]
    found = sum((_documents_with(own, toxic[part]) for own, part in zip(tokens, parts)), np.zeros((2, BUCKETS), int))
    spelled = _toxic_spellings(found, toxic)
    return [_Block(own, spelled[own.features].any(axis=0) & toxic[part][own.row], _steps(own.line), part.stop - part.start)
            for own, part in zip(tokens, parts)]


def _train_field(blocks: list[_Block]) -> tuple[np.ndarray, np.ndarray]:
    """Feature and transition weights that make the tags likely; without a toxic tag every word is clean."""
    if not any(block.tag.any() for block in blocks):
        return np.full(BUCKETS, -1.0), np.zeros((2, 2))
    weights, transitions, size = np.zeros(BUCKETS), np.zeros((2, 2)), sum(len(block.tag) for block in blocks)
    squares, moved, seen = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8), np.zeros((2, 2))
    for block in blocks:
        for last, now in zip(block.steps, block.steps[1:]):
            np.add.at(seen, (block.tag[last[: len(now)]].astype(int), block.tag[now].astype(int)), 1)
    for _ in range(STEPS):
        slope, expected = np.zeros(BUCKETS), np.zeros((2, 2))
        for block in blocks:
            marginal, moves = _forward_backward(weights[block.tokens.features].sum(axis=0), transitions, block.steps)
            expected += moves
            for feature in block.tokens.features:
                slope += np.bincount(feature, block.tag - marginal, BUCKETS)
        slope = slope / size - DECAY * weights
        slope[0] = 0
        squares += slope**2
        weights += RATE * slope / np.sqrt(squares)
        change = (seen - expected) / size
        moved += change**2
        transitions += RATE * change / np.sqrt(moved)
    return weights, transitions


def train_toxicity(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Learns the field and the document score from labelled texts; without toxic ones, no text counts as toxic."""
    # A block takes as many steps as its longest line has words, so texts with long lines share their blocks.
    order = sorted(range(len(texts)), key=lambda k: max(map(len, texts[k].split("\n"))))
    texts, target = [texts[k] for k in order], np.array([toxic[k] for k in order], bool)
    blocks = _blocks(texts, target)
    weights, transitions = _train_field(blocks)
    # A clean document without words is always part of the evidence.
    inputs, target, document = [np.eye(1, 4)], np.append(False, target), np.zeros(4)
    for block in blocks:
        marginal, _ = _forward_backward(weights[block.tokens.features].sum(axis=0), transitions, block.steps)
        inputs.append(_summary(marginal, block.tokens.row, block.documents))
    inputs = np.concatenate(inputs)
    for _ in range(50):  # Newton steps of a logistic regression
        chance = 1 / (1 + np.exp(-inputs @ document))
        slope = inputs.T @ (target - chance) - 0.1 * document
        document += np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(4), slope)
    return ToxicityModel(weights.astype(np.float32), transitions, document)


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[bool]]:
    """Up to SAMPLE_DOCUMENTS labelled texts of each kind, or stretches of them."""
    labels = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("labelled"), "toxic")
    picked = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE_DOCUMENTS) for kind in (0, 1)]
    picked = F.broadcast(picked[0].union(picked[1]))
    more = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0))
    stretch = F.substring("text", (F.pmod(F.xxhash64("text"), more + 1) + 1).cast("int"), F.lit(SAMPLE_CHARACTERS))
    rows = docs.join(picked, F.col("doc_id") == F.col("labelled")).where("text is not null").select(stretch.alias("text"), "toxic")
    rows = rows.groupBy("text").agg(F.max("toxic").alias("toxic")).orderBy("text").collect()  # copies would count as evidence
    return [row.text for row in rows], [row.toxic == 1 for row in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans``, the character ranges of words toxic with probability ``least``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have no spans and the score of a text without toxic words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, transitions, document = sent.value
        for batch in (part for whole in batches for part in text_slices(whole, "text", 2 << 20)):
            tokens = _tokens(batch.column("text"))
            score = np.zeros(len(tokens.row))
            for feature in tokens.features:
                score += weights[feature]
            marginal, _ = _forward_backward(score, transitions, _steps(tokens.line))
            result = 1 / (1 + np.exp(-_summary(marginal, tokens.row, batch.num_rows) @ document))
            spans, raw = [[] for _ in range(batch.num_rows)], {}
            for k in np.flatnonzero(marginal >= least).tolist():
                row = int(tokens.row[k])
                text = raw.setdefault(row, batch.column("text")[row].as_py().encode())
                start = len(text[: tokens.start[k]].decode())
                spans[row].append({"start": start, "end": start + len(text[tokens.start[k] : tokens.end[k]].decode())})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(result), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    own = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them; the rest, chosen by id, is held out."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"]).where(remainder != 0)
    scored = score_toxicity(docs, train_toxicity(*_sample(docs, labels)))
    return scored.select("doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
