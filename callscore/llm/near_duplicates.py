"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents are compared as sets of word shingles.  The steps:

1. One pass over the texts sketches every document: set size, a digest of the
   set, a MinHash signature and the keys of its bands.  Documents with equal
   sets form a class; only the member with the smallest id goes on.
2. Classes that share a band key are candidates.  In buckets of up to
   ``SMALL_BUCKET`` classes, each is compared with the first; then those that
   are still in different components are compared by pairs.  Larger buckets
   chain their classes into families, which are compared in blocks inside
   tasks, so neither the pairs nor a whole family are ever held in one place.
3. Candidates compare their signatures batch by batch and drop out once the
   posterior probability of enough similarity falls below ``MISS_PROBABILITY``.
4. Survivors are checked exactly on their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscore.llm.components import connected_components
from callscore.llm.shingles import MinHasher, shingle_sets, similar
from callscore.llm.storage import stored
from callscore.llm.words import mix, text_slices
from callscore.sources.tables import read_table

#: A pair at similarity 0.8 misses all 45 bands of 6 values once in a million.
BANDS, BAND_ROWS = 45, 6
#: Signature values compared before each decision.
BATCH = 30
#: A candidate is dropped once it is similar enough with less than this probability.
MISS_PROBABILITY = 1e-6
#: Larger buckets are compared in blocks instead of by pairs.
SMALL_BUCKET = 32
#: Documents of a block; a task compares two blocks.
BLOCK = 256

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary, keys array<long>"


def least_matches(percent: int, size: int = BANDS * BAND_ROWS, miss: float = MISS_PROBABILITY) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) after each batch.

    With a uniform prior, the similarity after m matches in n values has the
    distribution Beta(m + 1, n - m + 1); it exceeds t with the probability
    that n + 1 trials of chance t give at most m successes.
    """
    t, out = percent / 100, []
    for n in [*range(BATCH, size, BATCH), size]:
        tail, m = 0.0, 0
        while m <= n:
            tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        out.append((n, m))
    return out


def plausible(one: np.ndarray, other: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the signature pairs that no batch rules out."""
    left, matches, done = np.arange(len(one)), np.zeros(len(one), np.int32), 0
    for n, needed in steps:
        matches = matches + (one[left, done:n] == other[left, done:n]).sum(axis=1)
        left, matches, done = left[matches >= needed], matches[matches >= needed], n
    return left


def _sketches(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(BANDS * BAND_ROWS)
        weights = np.random.default_rng(11).integers(1, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            sizes, digests, signatures, keys = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words_per_shingle):
                sizes.append(len(shingles))
                if len(shingles):
                    least = hasher(shingles)
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    signatures.append(least.astype("<u2").tobytes())
                    bands = (least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
                    keys.append(mix(bands).view(np.int64))
                else:
                    digests.append(None), signatures.append(None), keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "signature", "keys"])
    return run


def _compare_signatures(steps: list[tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(batch.num_rows, -1)
                              for c in ("signature", "other_signature"))
                yield batch.select(["node", "other"]).take(pa.array(plausible(one, other, steps)))
    return run


def _confirm(words_per_shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 20)):
            pairs = zip(shingle_sets(batch.column("text"), words_per_shingle),
                        shingle_sets(batch.column("other_text"), words_per_shingle))
            yield batch.select(["node", "other"]).filter(pa.array([similar(a, b, percent) for a, b in pairs], pa.bool_()))
    return run


def _link_blocks(words_per_shingle: int, percent: int, steps: list[tuple[int, int]]):
    """Links between two blocks of a family, or within one, that join documents not yet joined by the others."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("node").to_pylist()
        side = np.array(table.column("side").to_pylist())
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(len(ids), -1)
        sets = [s for batch in table.to_batches() for part in text_slices(batch, "text")
                for s in shingle_sets(part.column("text"), words_per_shingle)]
        root, links = np.arange(len(ids)), []
        for k in range(len(ids)):
            rest = np.arange(k + 1, len(ids))
            if side.any():  # two blocks: pairs within one are another task's
                rest = rest[side[rest] != side[k]]
            rest = rest[root[rest] != root[k]]
            for m in rest[plausible(np.broadcast_to(signatures[k], (len(rest), signatures.shape[1])), signatures[rest], steps)]:
                if root[k] != root[m] and similar(sets[k], sets[m], percent):
                    links.append((ids[k], ids[m]))
                    root[root == root[m]] = root[k]
        return pa.table({"node": pa.array([a for a, _ in links], pa.int64()), "other": pa.array([b for _, b in links], pa.int64())})
    return run


def _family_links(large: DataFrame, texts: DataFrame, sketches: DataFrame, link) -> DataFrame:
    """Links between classes of large buckets, compared block against block."""
    rows = texts.join(large, "node").join(sketches, "node")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.select("*", partner.alias("partner")).select(
        "family", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
        (F.col("block") > F.col("partner")).cast("int").alias("side"), "node", "signature", "text")
    return rows.groupBy("family", "low", "high").applyInArrow(link, "node long, other long")


def link_documents(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` in a hundred or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    shingle is ``words_per_shingle`` consecutive words, split at ASCII white
    space, with A-Z counting as a-z; a shorter text is one shingle.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links), ``kept`` (whether that is the
    document itself).  Texts that are null or without words have no shingle
    and link with nothing.  Rows that repeat an id count as one document with
    several texts.  Rows without an id have no component and are kept.
    """
    steps = least_matches(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketches(words_per_shingle), SKETCH_SCHEMA), "sketches")

    sets = sketches.where("doc_id is not null and n_shingles > 0")
    classes = sets.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    copies = sets.select("doc_id", "digest").join(classes.where("copies > 1"), "digest").select("doc_id", "node")
    # One row per class: the first of it, with its sketch.
    firsts = sets.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    firsts = firsts.withColumnRenamed("doc_id", "node")

    bands = firsts.select("node", F.explode("keys").alias("key"))
    buckets = bands.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    members = stored(bands.join(buckets, "key"), "buckets")

    chains = members.where(F.col("size") > SMALL_BUCKET).select("node", "first").distinct()
    family = connected_components(chains)
    family = family.union(family.select("component", "component").distinct()).toDF("node", "family")
    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    large = stored(family.join(blocks, "family"), "families")

    signatures = firsts.select("node", "signature")
    others = signatures.select(F.col("node").alias("other"), F.col("signature").alias("other_signature"))
    texts = docs.withColumnRenamed("doc_id", "node")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar, by their signatures and then by their full sets."""
        compared = pairs.join(signatures, "node").join(others, "other").select("node", "other", "signature", "other_signature")
        likely = stored(compared.mapInArrow(_compare_signatures(steps), "node long, other long"), "pairs")
        own = stored(texts.join(likely.select("node").union(likely.select("other")).distinct(), "node", "left_semi"), "texts")
        both = likely.join(own, "node").join(own.toDF("other", "other_text"), "other").select("node", "other", "text", "other_text")
        return stored(both.mapInArrow(_confirm(words_per_shingle, percent), "node long, other long"), "links")

    # Members of one family meet in its blocks, so they aren't paired again in small buckets.
    small = members.where(F.col("size") <= SMALL_BUCKET).select("node", "key", "first").join(large.select("node", "family"), "node", "left")
    apart = F.expr("coalesce(family != other_family, true)")
    leads = large.select(F.col("node").alias("other"), F.col("family").alias("other_family"))
    star = small.where("node != first").select("node", F.col("first").alias("other"), "family").distinct()
    near = confirmed(star.join(leads, "other", "left").where(apart).select("node", "other"))

    # What the first of a bucket has joined needs no further links; only classes still apart are compared.
    group = connected_components(near)
    small = small.join(group, "node", "left").withColumn("component", F.coalesce("component", "node")).where("node != first")
    rest = small.join(small.toDF("other", "key", "other_first", "other_family", "other_component"), "key")
    rest = rest.where(apart & F.expr("node < other and component != other_component")).select("node", "other").distinct()
    joined = _family_links(large, texts, signatures, _link_blocks(words_per_shingle, percent, steps))
    links = near.union(confirmed(rest)).union(joined).union(copies)

    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(
        connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest ``doc_id``.

    Of rows that repeat an id, the one whose text sorts first stays; rows
    without an id all stay.  All columns are kept as they are.
    """
    groups = link_documents(docs, words_per_shingle, percent)
    named = docs.join(groups.where("kept and doc_id is not null").select("doc_id").distinct(), "doc_id", "left_semi")
    order = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last())
    first = named.select(F.struct(*docs.columns).alias("document"), F.row_number().over(order).alias("place")).where("place = 1")
    return first.select("document.*").unionByName(docs.where("doc_id is null"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return link_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]), words_per_shingle=4)
