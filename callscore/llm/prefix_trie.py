"""Shared openings of conversations as a trie, with totals for every subtree.

Each distinct sequence of first turns is a node.  A node's key is a digest of
its turns, so nodes are counted by plain grouping and no text is shuffled.

Totals over subtrees are rolled up by centroid decomposition.  A node's weight
counts the turns of all conversations from it on.  Subtrees up to a weight of
about the square root of all turns are rolled up in tasks, many in each; their
totals then join the few heavier nodes above them, which are rolled up in turn.
So neither a very common opening nor a very long conversation makes a task
that grows with the whole table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscore.llm.centroids import subtree_sums
from callscore.llm.digests import ordered_digests
from callscore.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of a node's key.
KEY = 16


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of all openings of each conversation, from the one without turns on."""
    for batch in batches:
        out = []
        for turns in batch.column("turns").to_pylist():
            state, keys = hashlib.blake2b(digest_size=KEY), []
            keys.append(state.digest())
            for turn in turns or []:
                state.update(turn)
                keys.append(state.digest())
            out.append(keys)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("words"), pa.array(out, pa.list_(pa.binary()))], ["conv_id", "words", "keys"])


def _roll_up(table: pa.Table) -> pa.Table:
    """Adds the totals of subtrees to nodes; ``top`` marks those whose parent isn't in the table."""
    table = table.combine_chunks()
    keys, parents = (np.array(table.column(name).to_pylist(), f"S{KEY}") for name in ("key", "parent"))
    order = np.argsort(keys)
    at = np.minimum(np.searchsorted(keys, parents, sorter=order), len(keys) - 1)
    inside = keys[order[at]] == parents
    up = np.where(inside, order[at], np.arange(len(keys)))
    values = np.stack([table.column(name).to_numpy() for name in ("n_leaves", "saved_tokens")], axis=1)
    sums = subtree_sums(up, table.column("weight").to_numpy(), values)
    return pa.table({"key": table.column("key"), "parent": table.column("parent"), "top": pa.array(~inside),
                     "n_leaves": pa.array(sums[:, 0]), "saved_tokens": pa.array(sums[:, 1])})


def _subtree_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``key``, ``n_leaves`` and ``saved_tokens`` of every node's subtree."""
    turns, longest = paths.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0)), F.coalesce(F.max(F.size("keys")), F.lit(1))).first()
    # Heavier nodes lie above lighter subtrees, at most ``longest`` of them for every ``limit`` turns.
    limit = max(1, math.isqrt(turns * longest))
    heavy = nodes.where(F.col("weight") > limit)
    # Each conversation's first node that isn't heavy leads the subtree of all its later ones.
    steps = paths.select("conv_id", F.explode("keys").alias("key")).join(heavy.select("key"), "key", "left_semi")
    steps = steps.groupBy("conv_id").agg(F.count("*").cast("int").alias("steps"))
    lead = F.get("keys", F.coalesce("steps", F.lit(0)))
    leads = paths.join(steps, "conv_id", "left").select("conv_id", F.pmod(F.xxhash64(lead), F.lit(turns // (2 * limit) + 1)).alias("part"))
    schema = "key binary, parent binary, top boolean, n_leaves long, saved_tokens long"
    light = nodes.where(F.col("weight") <= limit).join(leads, "conv_id")
    light = stored(light.groupBy("part").applyInArrow(_roll_up, schema), "subtrees")

    below = light.where("top").groupBy(F.col("parent").alias("key")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    above = heavy.join(below, "key", "left").select(
        "key", "parent", "weight", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))
    above = above.withColumn("part", F.lit(0)).groupBy("part").applyInArrow(_roll_up, schema)
    return light.union(above).select("key", "n_leaves", "saved_tokens")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all conversations, a row per distinct sequence of first turns.

    ``turns`` needs ``conv_id``, ``place`` (the order within a conversation),
    ``role`` and ``text``; a null role or text counts as empty, and turns at
    the same place follow in the order of their digests.  ``conversations``
    lists every ``conv_id``, with turns or not; repeated ids count once, and
    null ids and turns of ids that it lacks are left out.  Other columns are
    ignored.

    Returns ``conv_id`` (the smallest member: a conversation that starts with
    these turns), ``depth`` (their number), ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (words of the subtree's turns that needn't be stored or
    computed again for further members) and ``ends_sha256`` (SHA-256 of the
    ascending ids of members without further turns, joined by commas).
    Without conversations there is no row.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.select("conv_id", F.struct("place", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    said = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    own = conversations.select("conv_id").where("conv_id is not null").distinct().join(said, "conv_id", "left")
    kind = own.schema["conv_id"].dataType.simpleString()
    own = own.select("conv_id", F.col("turns")["digest"].alias("turns"), F.col("turns")["words"].alias("words"))
    paths = stored(own.mapInArrow(_keys, f"conv_id {kind}, words array<int>, keys array<binary>"), "paths")

    steps = paths.select("conv_id", "keys", "words", F.posexplode("keys").alias("depth", "key"))
    ends = F.col("depth") + 1 == F.size("keys")
    words = F.coalesce(F.get("words", F.col("depth") - 1), F.lit(0))
    nodes = steps.select("conv_id", "key", "depth", F.get("keys", F.col("depth") - 1).alias("parent"), words.alias("words"), ends.alias("ends"),
                         (F.size("keys") - F.col("depth")).alias("turns")).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").cast("long").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.sum("turns").alias("weight"), F.min("ends").cast("long").alias("n_leaves"),
        ((F.count("*") - 1) * F.first("words")).alias("saved_tokens"))
    nodes = stored(nodes.withColumn("parent", F.coalesce("parent", F.lit(b""))), "nodes")

    totals = _subtree_totals(nodes, paths)
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    last = paths.select(F.element_at("keys", -1).alias("key"), F.col("conv_id").cast("string").alias("value"), F.col("conv_id").alias("place"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.drop("n_leaves", "saved_tokens").join(parents, "parent", "left").join(totals, "key").join(children, "key", "left")
    return out.join(ordered_digests(last, ","), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
