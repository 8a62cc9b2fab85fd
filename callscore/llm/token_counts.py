"""Token counts at every prefix of a text, for a SentencePiece BPE model.

The count of a prefix follows from the counts of shorter ones: its last token
is the only one that may follow the encoding of what comes before.  The table
of a text answers how many tokens any prefix has and where to cut for a
budget, without encoding again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from callscore.llm.merges import MergeAutomaton, WordTable, can_follow
from callscore.llm.words import text_slices
from callscore.sources.tables import read_table

SPACE = "▁"
#: Separates the words that are counted together; the model turns it into ``SPACE``, so no word has it.
BREAK = " "
TOKEN_LIMIT = 4096


class PieceMerges(MergeAutomaton):
    """Merge automaton of a SentencePiece BPE model, in which any two parts join whose union is a piece.

    Pieces of spaces alone have the lowest scores, so spaces join after
    everything else; they are counted apart.  A character without a piece
    stands for as many tokens as it has UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        score = {pieces.id_to_piece(i): pieces.get_score(i) for i in range(pieces.get_piece_size())
                 if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i) or pieces.is_unused(i))}
        self.runs = {len(piece) for piece in score if set(piece) == {SPACE}} | {1}
        order = {piece: -s for piece, s in score.items() if len(piece) > 1 and set(piece) != {SPACE}}
        signs = dict.fromkeys(piece for piece in score if len(piece) == 1)
        parts, birth = {}, {}

        def rank(left: str, right: str) -> float | None:
            return birth.get(left + right)

        # In the order of merging, each piece is made of the two tokens that spell it so far.
        for piece in sorted(order, key=order.__getitem__):
            for k in range(1, len(piece)):
                halves = piece[:k], piece[k:]
                if all(half in signs or half in parts for half in halves) and can_follow(*halves, rank, parts, birth):
                    parts[piece], birth[piece] = halves, order[piece]
                    break
        super().__init__(list(signs), parts, rank)


def joined_spaces(count: int, runs: set[int]) -> int:
    """Tokens of ``count`` spaces: the leftmost two parts join as long as their union is in ``runs``."""
    parts, place = [1] * count, 0
    while place + 1 < len(parts):
        if parts[place] + parts[place + 1] in runs:
            parts[place] += parts.pop(place + 1)
            place = max(0, place - 1)
        else:
            place += 1
    return len(parts)


class PrefixCounts:
    """Counts the tokens of every prefix of texts."""

    def __init__(self, model: bytes):
        self.merges = PieceMerges(model)
        self.signs = {token for token in self.merges.tokens if len(token) == 1}
        self.most = max(self.merges.runs)
        self.spaces = [joined_spaces(k, self.merges.runs) for k in range(self.most)]
        # A word with the spaces before it, but for the first.
        self.word = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
        self.words = WordTable(self._count_words)

    def _spaces(self, count: int) -> int:
        return count // self.most + self.spaces[count % self.most]

    def _count_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts after each character of the words, each with one more space before it."""
        bare = [word.lstrip(SPACE) for word in words]
        text = BREAK.join(SPACE + word for word in bare) + BREAK
        last, count = self.merges.prefixes(text)
        ends = np.cumsum([len(word) + 2 for word in bare])
        # Nothing joins across a character without a piece: counts go on from what was before it.
        counts, done = np.array(count, np.int64), np.zeros(len(text) + 1, np.int64)
        for sign in set(text) - self.signs - {BREAK}:
            for found in re.finditer(re.escape(sign), text):
                done[found.end()] = counts[found.start()] + len(sign.encode())
        counts += np.cumsum(done)
        starts = np.concatenate([[0], ends[:-1]])
        counts -= np.repeat(np.cumsum(done)[starts], np.diff(np.append(starts, len(text) + 1)))
        inside = np.ones(len(text) + 1, bool)
        inside[starts] = inside[ends] = False
        sizes, values = ends - starts - 1, counts[inside].astype(np.int32)
        if any(map(str.startswith, words, repeat(SPACE))):
            rows = np.split(values, np.cumsum(sizes)[:-1])
            for k, (word, own) in enumerate(zip(words, bare)):
                if len(word) > len(own):
                    rows[k] = self._after_spaces(len(word) - len(own), last[starts[k]:ends[k]], rows[k])
            sizes, values = np.array(list(map(len, rows)), np.int64), np.concatenate(rows)
        return sizes, values

    def _after_spaces(self, before: int, last: list[int], counts: np.ndarray) -> np.ndarray:
        """The counts of a word with ``before`` more spaces in front.

        The last space joins the word or, if it is a token of its own, the
        spaces before it.
        """
        alone = [True] * len(last)
        for end in range(2, len(last)):
            start = end - self.merges.sizes[last[end]] if last[end] >= 0 else end - 1
            alone[end] = alone[start] if start else False
        counts = counts + np.where(alone[1:], self._spaces(before + 1) - 1, self._spaces(before)).astype(np.int32)
        return np.concatenate([np.array([self._spaces(k) for k in range(1, before + 1)], np.int32), counts])

    def tables(self, texts: list[str]) -> pa.ListArray:
        """For each text, the tokens of its first 0, 1, 2, ... characters."""
        words = [self.word.findall(SPACE + text.replace(" ", SPACE)) for text in texts]
        sizes, counts = self.words(list(chain.from_iterable(words)))
        ends = np.cumsum(sizes)
        before = np.cumsum(counts[ends - 1], dtype=np.int64) - counts[ends - 1]
        firsts = np.cumsum([0, *map(len, words)])  # each text begins with a word
        before -= np.repeat(before[firsts[:-1]], np.diff(firsts))
        counts += np.repeat(before, sizes).astype(np.int32)
        starts = np.concatenate([[0], ends])[firsts]
        counts[starts[:-1]] = 0  # the space that the model puts before a text is no token of an empty one
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(counts, pa.int32()))


def prefix_tables(docs: DataFrame, model: bytes) -> DataFrame:
    """The token counts of all prefixes of each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``model`` is the content of a SentencePiece BPE file.  Returns ``doc_id``,
    ``n_bytes`` and ``counts``, whose element n (from 0) is the number of
    tokens of the first n characters.  A null text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast({"model": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = sent.value.setdefault("counter", None) or PrefixCounts(model=sent.value["model"])
        sent.value["counter"] = counter  # the tables of earlier tasks of this process
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 20)):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            sizes = pa.array([len(text.encode()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, counter.tables(texts)], ["doc_id", "n_bytes", "counts"])

    own = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, n_bytes long, counts array<int>")


def longest_within(counts: Column, budget: int) -> Column:
    """The most characters, from the start, that have at most ``budget`` tokens."""
    return F.array_max(F.transform(counts, lambda count, n: F.when(count <= budget, n)))


def model_content(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Content of a model file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the limit of 4096 tokens."""
    tables = prefix_tables(read_table(spark, base_dir, "documents", ["doc_id", "text"]), model_content())
    tokens = F.element_at("counts", -1).cast("long")
    return tables.select("doc_id", "n_bytes", tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
