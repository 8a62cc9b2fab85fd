"""SHA-256 over the values of each key, joined in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_digests(rows: DataFrame, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (lower-case hex) of its string ``value``s in the order of ``place``.

    The values pass through one task per key, as the hash needs them in order,
    but none of them is held: memory doesn't grow with a key's rows.
    """
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            keys, digests = [], []
            for now, value in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist()):
                if state is None or now != key:
                    if state is not None:
                        keys.append(key), digests.append(state.hexdigest())
                    key, state = now, hashlib.sha256(value.encode())
                else:
                    state.update(between), state.update(value.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field("key").type), pa.array(digests, pa.string())], ["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.schema.field("key").type), pa.array([state.hexdigest()])], ["key", "sha256"])

    own = rows.select("key", "place", "value")
    kind = own.schema["key"].dataType.simpleString()
    ordered = own.repartition("key").sortWithinPartitions("key", "place").select("key", F.col("value").cast("string").alias("value"))
    return ordered.mapInArrow(run, f"key {kind}, sha256 string")
