"""Finds faults in conversations and repairs them at the least cost, by a parallel Viterbi search.

A sound conversation is empty, or it has an optional system turn and then user
and assistant turns in pairs.  Turns may be kept, given another role, deleted
or inserted.  The cheapest edits follow from the costs to go, worked out from
the last turn back to the first for each state that the edits before may have
left.

A long conversation is cut into chunks, which start at once from speculative
costs.  A chunk runs again when the costs that its successor found differ from
those it assumed by more than a constant; a constant changes no decision.
In mixed turns, costs soon cease to depend on where they started, so few passes
are needed.  Uniform ones, such as user turns only, may never settle: what
``PASSES`` leave open is settled by each chunk's costs between all pairs of
states, passed from chunk to chunk.  The edits are then traced forward, and the
chunks are linked by the state in which each one leaves off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from callscore.llm.storage import stored

#: Rows of a chunk, and passes over chunks with speculative costs.
CHUNK, PASSES = 4096, 4
WHITE_SPACE = " \t\n\x0b\f\r"
RETYPE, DELETE, INSERT = 2, 3, 2

#: States: nothing yet, after a system, a user and an assistant turn. An edit that sets the role leads to FOLLOWING.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: A row is coded as its role's state (EMPTY for any other role) plus these marks.
UNFINISHED, DOOMED = 4, 8
#: Costs to go at the end of a conversation: missing turns are inserted.
END = (0, 2 * INSERT, INSERT, 0)

PLACE = ["conv_id", "part", "chunk"]
INTS = pa.list_(pa.int32())
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def kept_state(state: int, code: int) -> int | None:
    """The state after a turn that keeps its role, or None where that role can't follow."""
    role = code & 3
    if role == SYSTEM:
        return SYSTEM if state == EMPTY else None
    return role if role == FOLLOWING[state] else None


def costs_to_go(codes: bytes, costs: tuple[int, ...]) -> list[tuple[int, ...]]:
    """For every row and the end, the cost from each state on; ``costs`` are those behind the last row."""
    out = [tuple(costs)]
    for code in reversed(codes):
        after = out[-1]
        if code & DOOMED:
            out.append(after)
            continue
        extra, here = bool(code & UNFINISHED), []
        for state in range(4):
            to = kept_state(state, code)
            best = min(DELETE + after[state], RETYPE + extra + after[FOLLOWING[state]])
            here.append(best if to is None else min(best, extra + after[to]))
        user, assistant = min(here[USER], INSERT + here[ASSISTANT]), min(here[ASSISTANT], INSERT + here[USER])
        out.append((min(here[EMPTY], INSERT + user), min(here[SYSTEM], INSERT + user), user, assistant))
    return out[::-1]


def trace(codes: bytes, costs: tuple[int, ...], state: int, last: bool) -> tuple[str, int, int, list[tuple[int, int]]]:
    """The cheapest edits from ``state`` on, the first in ASCII order where several cost the same.

    Returns their initials, their cost, the state they end in, and the turns
    that remain: the row and the new role's state, each 0 or EMPTY for none
    (rows count from 1).
    """
    to_go, letters, turns, cost = costs_to_go(codes, costs), [], [], 0
    for k, code in enumerate(codes):
        here, after, extra = to_go[k], to_go[k + 1], bool(code & UNFINISHED)
        while not code & DOOMED and here[state] != DELETE + after[state] and here[state] == INSERT + here[FOLLOWING[state]]:
            state = FOLLOWING[state]
            letters.append("I"), turns.append((0, state))
            cost += INSERT
        kept = kept_state(state, code)
        if code & DOOMED or here[state] == DELETE + after[state]:
            letters.append("D")
            cost += DELETE
        elif kept is not None and here[state] == extra + after[kept]:
            letters.append("K"), turns.append((k + 1, EMPTY))
            state, cost = kept, cost + extra
        else:
            state, cost = FOLLOWING[state], cost + extra + RETYPE
            letters.append("R"), turns.append((k + 1, state))
    while last and END[state]:
        state = FOLLOWING[state]
        letters.append("I"), turns.append((0, state))
        cost += INSERT
    return "".join(letters), cost, state, turns


def _chunks(size: int):
    """Codes and digests of consecutive rows of one conversation, at most ``size`` of them; rows come in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, conv = TaskContext.get().partitionId(), 0, None
        codes, keys, out = bytearray(), [], []
        for batch in chain(batches, [None]):
            rows = zip(*(column.to_pylist() for column in batch.columns)) if batch else [(None, 0, None, 1)]
            for owner, code, key, copies in rows:
                for copy in range(copies):
                    if codes and (owner != conv or len(codes) == size):
                        out.append((conv, number, bytes(codes), b"".join(keys)))
                        codes, keys, number = bytearray(), [], number + 1
                    conv = owner
                    codes.append(code | DOOMED if copy else code), keys.append(key)
            kind = batch.schema.field("conv_id").type if batch else kind
            convs, numbers, texts, digests = zip(*out) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(convs, kind), pa.array([part] * len(out), pa.int32()), pa.array(numbers, pa.int64()),
                 pa.array(texts, pa.binary()), pa.array(digests, pa.binary())], ["conv_id", "part", "chunk", "codes", "keys"])
            out = []
    return run


def _work(names: tuple[str, ...], schema: pa.Schema, work):
    """Appends the columns of ``schema``, as ``work`` gives them for each row's values of ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [work(*values) for values in zip(*(batch.column(name).to_pylist() for name in names))]
            columns = zip(*rows) if rows else [[]] * len(schema)
            place = batch.select(PLACE)
            yield pa.RecordBatch.from_arrays([*place.columns, *(pa.array(values, field.type) for values, field in zip(columns, schema))],
                                             [*place.schema.names, *schema.names])
    return run


def _back(codes: bytes, into: list[int]) -> tuple[list[int], list[int]]:
    costs = costs_to_go(codes, into)[0]
    return into, [cost - min(costs) for cost in costs]


def _between(codes: bytes, into: list[int]) -> tuple[list[int]]:
    """The costs from every state, for each state to leave off in."""
    far = 1 << 24
    return ([cost for end in range(4) for cost in costs_to_go(codes, tuple(0 if state == end else far for state in range(4)))[0]],)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs behind each chunk; a conversation's chunks come in order, the last one first."""
    conv, costs = None, END
    for batch in batches:
        found = []
        for owner, between in zip(batch.column("conv_id").to_pylist(), batch.column("between").to_pylist()):
            costs = costs if owner == conv else END
            conv = owner
            found.append([cost - min(costs) for cost in costs])
            costs = [min(between[4 * end + state] + found[-1][end] for end in range(4)) for state in range(4)]
        yield pa.RecordBatch.from_arrays([*batch.select(PLACE).columns, pa.array(found, INTS)],
                                         [*PLACE, "into"])


def _traced(codes: bytes, keys: bytes, into: list[int], state: int, last: bool):
    letters, cost, _, turns = trace(codes, into, state, last)
    roles = bytes(code & 3 for code in codes)
    illegal = sum(pair not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for pair in zip(roles, roles[1:]))
    kept = [{"key": keys[16 * row - 16 : 16 * row] if row else None, "role": ROLES.get(role)} for row, role in turns]
    return letters, cost, illegal, roles[0], roles[-1], kept


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each chunk starts; a conversation's chunks come in order."""
    conv, state = None, EMPTY
    for batch in batches:
        starts = []
        for owner, ends in zip(batch.column("conv_id").to_pylist(), batch.column("ends").to_pylist()):
            starts.append(state if owner == conv else EMPTY)
            conv, state = owner, ends[starts[-1]]
        yield pa.RecordBatch.from_arrays([*batch.select(PLACE).columns, pa.array(starts, pa.int32())],
                                         [*PLACE, "state"])


def _linked(chunks: DataFrame, kind: str) -> DataFrame:
    """For chunks of conversations that have several: the costs behind each one, and the state in which it starts."""
    order, place = Window.partitionBy("conv_id").orderBy("part", "chunk"), f"conv_id {kind}, part int, chunk long"
    end, unknown = F.array(*map(F.lit, END)), F.array(*[F.lit(0)] * 4)
    spots = chunks.select(*PLACE, F.lag("part").over(order).isNull().alias("first"), F.lead("part").over(order).isNull().alias("last"))
    none = F.lit(None).cast("array<int>").alias("out")
    costs = spots.where("not (first and last)").select(*PLACE, F.when(F.col("last"), end).otherwise(unknown).alias("into"), none)
    back = _work(("codes", "into"), pa.schema([("into", INTS), ("out", INTS)]), _back)
    for _ in range(PASSES):
        again = costs.where("out is null").drop("out").join(chunks.drop("keys"), PLACE).mapInArrow(back, f"{place}, into array<int>, out array<int>")
        costs = stored(costs.where("out is not null").unionByName(again), "costs")
        found = costs.withColumn("found", F.coalesce(F.lead("out").over(order), end))
        costs = found.select(*PLACE, F.col("found").alias("into"), F.when(F.col("found") == F.col("into"), F.col("out")).alias("out"))
        if costs.where("out is null").isEmpty():
            break
    else:
        between = costs.join(chunks.drop("keys"), PLACE).mapInArrow(
            _work(("codes", "into"), pa.schema([("between", INTS)]), _between), f"{place}, between array<int>")
        last_first = between.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"), F.desc("chunk"))
        costs = last_first.mapInArrow(_settle, f"{place}, into array<int>")
    ends = _work(("codes", "into"), pa.schema([("ends", INTS)]), lambda codes, into: ([trace(codes, into, state, False)[2] for state in range(4)],))
    ends = costs.join(chunks.drop("keys"), PLACE).mapInArrow(ends, f"{place}, ends array<int>")
    starts = ends.repartition("conv_id").sortWithinPartitions(*PLACE).mapInArrow(_follow, f"{place}, state int")
    return costs.withColumn("last", F.lead("part").over(order).isNull()).select(*PLACE, "into", "last").join(starts, PLACE)


def repair_turns(turns: DataFrame, conversations: DataFrame, chunk: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """Reports faults and the cheapest repair of every conversation, and gives the repaired turns.

    ``turns`` needs ``conv_id``, ``turn`` (a whole number; null comes first),
    ``role`` and ``text``; null roles and texts count as empty, and rows of the
    same turn follow by role, then by a digest of their text.  ``conversations``
    lists every ``conv_id``, with turns or not; null ids are left out.  Other
    columns are ignored.

    A turn's first fault counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (its last sign isn't ``.``, ``!`` or ``?``).  Keeping a turn is
    free, a new role costs 2, deleting 3, inserting an empty turn 2, and every
    truncated turn that stays costs 1; blank turns and duplicates must go.

    The first result has a row per conversation: ``conv_id``, ``gaps`` (turn
    numbers missing between the first and the last), the three counts,
    ``illegal`` (neighbours that can't follow each other), ``cost``, and
    ``audit``, the initials of the edits: K, R, D, I; of several cheapest ones
    the first in ASCII order.  The second has ``conv_id``, ``place`` (sorts the
    turns of a conversation), ``role`` and ``text``.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumn("key", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    state = F.when(F.col("role").startswith("s"), SYSTEM).when(F.col("role").startswith("u"), USER).when(
        F.col("role").startswith("a"), ASSISTANT).otherwise(EMPTY)
    rows = turns.select("conv_id", "turn", "role", "key", state.alias("state"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("open"))
    rows = rows.groupBy("conv_id", "turn", "role", "key", "state", "blank", "open").agg(F.count("*").alias("copies"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy(F.col("turn").asc_nulls_first())) > 1
    rows = stored(rows.withColumn("seen", seen), "rows")

    fresh = ~F.col("blank") & ~F.col("seen")
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - fresh.cast("int"))).alias("duplicate"),
        F.sum((fresh & F.col("open")).cast("long")).alias("truncated"))

    kind = rows.schema["conv_id"].dataType.simpleString()
    code = F.col("state") + F.when(~fresh, DOOMED).when(F.col("open"), UNFINISHED).otherwise(0)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "key"]
    place = f"conv_id {kind}, part int, chunk long"
    chunks = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", code.alias("code"), "key", "copies").mapInArrow(
        _chunks(chunk), f"{place}, codes binary, keys binary"), "chunks")

    links = chunks.join(_linked(chunks, kind), PLACE, "left").select(
        *PLACE, "codes", "keys", F.coalesce("into", F.array(*map(F.lit, END))).alias("into"), F.coalesce("state", F.lit(EMPTY)).alias("state"),
        F.coalesce("last", F.lit(True)).alias("last"))
    schema = pa.schema([("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()), ("opens", pa.int32()), ("closes", pa.int32()),
                        ("turns", pa.list_(pa.struct([("key", pa.binary()), ("role", pa.string())])))])
    traced = stored(links.mapInArrow(
        _work(("codes", "keys", "into", "state", "last"), schema, _traced),
        f"{place}, audit string, cost long, illegal long, opens int, closes int, turns array<struct<key: binary, role: string>>"), "edits")

    before = F.lag("closes").over(Window.partitionBy("conv_id").orderBy("part", "chunk"))
    parts = traced.drop("turns").withColumn("crossing", (~F.concat(before, "opens").isin("12", "23", "32")).cast("int"))
    edits = parts.groupBy("conv_id").agg(
        (F.sum("illegal") + F.coalesce(F.sum("crossing"), F.lit(0))).alias("illegal"), F.sum("cost").alias("cost"),
        F.concat_ws("", F.array_sort(F.collect_list(F.struct("part", "chunk", "audit")))["audit"]).alias("audit"))
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    report = ids.join(counts, "conv_id", "left").join(edits, "conv_id", "left").select(
        "conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in REPORT), F.coalesce("audit", F.lit("")).alias("audit"))

    kept = traced.select("conv_id", "part", "chunk", F.posexplode("turns").alias("row", "kept")).select(
        "conv_id", F.struct("part", "chunk", "row").alias("place"), "kept.key", F.col("kept.role").alias("new_role"))
    said = turns.groupBy("conv_id", "key").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    repaired = kept.join(said, ["conv_id", "key"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired
