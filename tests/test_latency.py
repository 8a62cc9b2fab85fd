"""Approximate latency percentiles against the exact ranks of each group."""

import bisect
import math
from collections import defaultdict

from callscore.operators.model_calls import model_latency_percentiles

from conftest import data_dir


def _within_rank(sorted_values, value, q, slack):
    target = math.ceil(q * len(sorted_values))
    first = bisect.bisect_left(sorted_values, value) + 1
    last = bisect.bisect_right(sorted_values, value)
    return first <= last and first <= target + slack and last >= target - slack


def test_percentiles_are_close_to_exact_ranks(spark):
    calls = spark.read.parquet(data_dir("sf0.01") + "/model_calls.parquet")
    groups = defaultdict(list)
    for r in calls.select("task", "outcome", "latency_ms").collect():
        groups[(r.task, r.outcome)].append(r.latency_ms)
    got = {(r.task, r.outcome): r for r in model_latency_percentiles(calls).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        slack = 0.01 * len(values)
        assert row.n_requests == len(values) and row.max_ms == values[-1]
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert _within_rank(values, value, q, slack), (key, q, value)
