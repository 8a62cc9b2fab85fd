"""Byte-level BPE: encodes texts to token ids and decodes them again.

The tokenizer file is read on the driver and sent to the tasks.  A text is
split into words by the usual pattern for this kind of tokenizer.  Each task
process compiles the merges into a table of arcs once, and walks each distinct
word through it; decoding joins the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.llm.merge_gadgets import GadgetAutomaton
from callscore.llm.merges import WordTable
from callscore.llm.words import text_slices
from callscore.sources.tables import read_table

#: Contractions, letters, digits, other signs, and space that no word takes; {} stand for letters, digits and space.
WORD = r"'(?:[sdmt]|ll|ve|re)| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
CLASSES = (r"\p{L}", r"\p{N}", r"\s")


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def common_ranges(signs: str) -> str:
    """The class ``signs`` as ranges of characters up to U+FFFF, which ``re`` looks up in a bitmap."""
    runs = regex.findall(f"[{signs}]+", "".join(map(chr, range(1 << 16))))
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)


class BytePairs:
    """Encoder and decoder for one tokenizer file of the ``tokenizers`` library, in JSON."""

    def __init__(self, source: str):
        settings = json.loads(source)
        spelling = str.maketrans({sign: chr(b) for sign, b in byte_signs().items()})
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.ids = {token.translate(spelling): id for token, id in settings["model"]["vocab"].items() if token not in self.special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"])
        self.merges = [(left.translate(spelling), right.translate(spelling)) for left, right in merges]
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.word, self.rare = regex.compile(WORD.format(*CLASSES)), re.compile("[\U00010000-\U0010ffff]")
        self.common_word = re.compile(WORD.format(*map(common_ranges, CLASSES)))
        self.table = WordTable(self._encode_words)

    @cached_property
    def automaton(self) -> GadgetAutomaton:
        """Built on first use: decoding needs the labels alone."""
        return GadgetAutomaton([token for token in self.ids if len(token) == 1], self.merges)

    @cached_property
    def numbers(self) -> list[int]:
        """The id of each of the automaton's tokens."""
        return [self.ids[token] for token in self.automaton.tokens]

    @cached_property
    def labels(self) -> pa.Array:
        """The bytes that each id stands for."""
        spelled = {id: token.encode("latin-1") for token, id in self.ids.items()} | {id: text.encode() for text, id in self.special.items()}
        return pa.array([spelled.get(id, b"") for id in range(max(spelled) + 1)], pa.large_binary())

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        automaton, numbers, sizes, values = self.automaton, self.numbers, [], []
        for word in words:
            if word in self.special:
                ids = [self.special[word]]
            else:
                ids = [numbers[token] for token in automaton.encode(word.encode().decode("latin-1"))]
            sizes.append(len(ids)), values.extend(ids)
        return np.array(sizes, np.int64), np.array(values, np.int32)

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded on their own; special strings are parts as well."""
        if self.split is not None and any(special in text for special in self.special):
            parts = self.split.split(text)
            return list(chain.from_iterable([part] if part in self.special else self.word.findall(part) for part in parts))
        return (self.word if self.rare.search(text) else self.common_word).findall(text)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text; the tokenizer's special strings become their own ids."""
        words = list(map(self.words, texts))
        sizes, ids = self.table(list(chain.from_iterable(words)))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, words)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that the ids' labels spell; bytes that aren't UTF-8 become replacement characters."""
        spelled = self.labels.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = pc.binary_length(spelled).to_numpy().cumsum()
        ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), spelled.buffers()[2]])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())


def _tokenizer(sent: dict) -> BytePairs:
    """The tokenizer for a source sent to the tasks, with the tables of earlier tasks of the same process."""
    if "tokenizer" not in sent:
        sent["tokenizer"] = BytePairs(sent["source"])
    return sent["tokenizer"]


def encode_texts(docs: DataFrame, source: str) -> DataFrame:
    """``docs`` (``doc_id`` and ``text``; other columns are ignored) as ``doc_id`` and ``ids``, an array of int.

    ``source`` is the content of the tokenizer file.  Null and empty texts
    give an empty array.
    """
    sent = docs.sparkSession.sparkContext.broadcast({"source": source})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value)
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 20)):
            ids = tokenizer.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    own = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, source: str) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids``) with the column ``text`` that the ids spell; null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast({"source": source})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*batch.columns, tokenizer.decode(batch.column("ids"))], [*batch.schema.names, "text"])

    own = encoded.select("doc_id", "ids")
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def tokenizer_source(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    source = tokenizer_source()
    round_trip = decode_ids(encode_texts(read_table(spark, base_dir, "documents", ["doc_id", "text"]), source), source)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return round_trip.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                             F.sha2("text", 256).alias("decoded_sha256"))
