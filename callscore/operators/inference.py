"""Language-model calls over a table, with retries, pacing and status columns.

A backend is any picklable object with ``generate(prompt) -> str``.  It
raises ``PromptBlocked`` when the model refuses a prompt and any other
exception for a failed request; an empty string is an empty reply.  Each
Spark task builds its own client, so nothing is shared between tasks.

The transcript of a long call can take hundreds of megabytes.  A backend that
also has ``generate_parts(parts) -> Iterable[str]`` gets the whole prompt as
consecutive strings, which it may read more than once, and may reply the same
way, so that neither has to be one string in the task.

The request budget is global: with ``requests_per_second`` and ``tasks``
partitions, every task keeps at least ``tasks / requests_per_second``
seconds between its own requests.  Model output should be written before it
is sorted or joined, so that no request is ever sent twice for one row;
task retries can still repeat a request, so delivery is at least once.
"""

from __future__ import annotations

import codecs
import struct
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from callscore.session import ship_library


class PromptBlocked(Exception):
    """The model refused to answer the prompt."""


@dataclass(frozen=True)
class RetryPolicy:
    """How one kind of request reacts to failures.

    Rate-limit errors (text with '429' or 'quota', any case) wait
    ``rate_limit_wait`` seconds times the attempt number and retry.  Other
    errors and empty replies retry after their wait, or end the request
    when the wait is None.  The last attempt gets no wait after it.
    """

    name: str
    max_attempts: int = 5
    rate_limit_wait: float = 30.0
    error_wait: float | None = None
    empty_wait: float | None = None


# Translation retries everything retryable; scoring gives up on other errors
# and keeps an empty reply.
TRANSLATION_POLICY = RetryPolicy("translate", error_wait=5.0, empty_wait=2.0)
SCORING_POLICY = RetryPolicy("score")


def is_rate_limit_error(message: str) -> bool:
    text = message.lower()
    return "429" in text or "quota" in text


@dataclass
class CallResult:
    reply: str | pa.Buffer | None
    status: str
    attempts: int
    waited: float


def call_with_retry(generate: Callable, prompt: str | pa.StringScalar, policy: RetryPolicy,
                    sleep: Callable[[float], None] = time.sleep) -> CallResult:
    """One request under ``policy``: status is ok, empty, blocked, error or exhausted."""
    waited = 0.0
    for attempt in range(1, policy.max_attempts + 1):
        last = attempt == policy.max_attempts
        try:
            reply = generate(prompt)
        except PromptBlocked:
            return CallResult(None, "blocked", attempt, waited)
        except Exception as err:
            if is_rate_limit_error(str(err)):
                wait = policy.rate_limit_wait * attempt
            elif policy.error_wait is not None:
                wait = policy.error_wait
            else:
                return CallResult(None, "error", attempt, waited)
            if not last:
                sleep(wait)
                waited += wait
            continue
        if reply:
            return CallResult(reply, "ok", attempt, waited)
        if policy.empty_wait is None:
            return CallResult(reply, "empty", attempt, waited)
        if not last:
            sleep(policy.empty_wait)
            waited += policy.empty_wait
    return CallResult(None, "exhausted", policy.max_attempts, waited)


PART_BYTES = 1 << 20


class PromptParts:
    """The consecutive strings of a prompt, decoded from Arrow's bytes whenever they are read."""

    def __init__(self, prompt: pa.StringScalar):
        self.data = prompt.as_buffer()

    def __iter__(self) -> Iterator[str]:
        starts = range(0, self.data.size, PART_BYTES)
        return codecs.iterdecode((self.data.slice(k, min(PART_BYTES, self.data.size - k)).to_pybytes() for k in starts), "utf-8")


def _encoded(parts: Iterable[str]) -> pa.Buffer:
    out = pa.BufferOutputStream()
    for part in parts:
        out.write(part.encode("utf-8"))
    return out.getvalue()


RESULT_FIELDS = [
    StructField("reply", StringType()),
    StructField("status", StringType()),
    StructField("attempts", IntegerType()),
]


def _answered(row: pa.RecordBatch, result: CallResult) -> pa.RecordBatch:
    """``row`` with its answer; Arrow uses the encoded reply as it is, without another copy."""
    if result.reply is None:
        reply = pa.nulls(1, pa.string())
    else:
        data = pa.py_buffer(result.reply.encode("utf-8")) if isinstance(result.reply, str) else result.reply
        reply = pa.StringArray.from_buffers(1, pa.py_buffer(struct.pack("=2i", 0, data.size)), data)
    columns = [*row.columns, reply, pa.array([result.status]), pa.array([result.attempts], pa.int32())]
    return pa.RecordBatch.from_arrays(columns, [*row.schema.names, *(f.name for f in RESULT_FIELDS)])


def generate(
    df: DataFrame,
    prompt_col: str,
    backend_factory: Callable[[], object],
    policy: RetryPolicy,
    tasks: int | None = None,
    requests_per_second: float | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Adds reply, status and attempts: one model request per row.

    Rows are spread over ``tasks`` partitions, which is the number of
    requests in flight at once.  The prompt column is dropped from the
    output; every other column passes through.
    """
    ship_library()
    keep = [f for f in df.schema.fields if f.name != prompt_col]
    schema = StructType(keep + RESULT_FIELDS)
    tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    interval = tasks / requests_per_second if requests_per_second else 0.0
    names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = backend_factory()
        last_sent = [0.0]

        def paced(prompt: pa.StringScalar) -> str | pa.Buffer:
            if interval:
                gap = interval - (time.monotonic() - last_sent[0])
                if gap > 0:
                    sleep(gap)
                last_sent[0] = time.monotonic()
            if hasattr(client, "generate_parts"):
                return _encoded(client.generate_parts(PromptParts(prompt)))
            return client.generate(prompt.as_py())

        for batch in batches:
            prompts, kept = batch.column(prompt_col), batch.select(names)
            for i in range(batch.num_rows):
                # No name is kept for a prompt or a reply, so both are freed before the next request.
                yield _answered(kept.slice(i, 1), call_with_retry(paced, prompts[i], policy, sleep))

    return df.repartition(tasks).mapInArrow(run, schema)


def status_counts(results: DataFrame) -> DataFrame:
    return results.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
