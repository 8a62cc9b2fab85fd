import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callscore.operators.ordering import number_rows, running_sums


def test_number_rows_matches_row_number(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10_000), 700)
    rows = [(k, rnd.random() < 0.3) for k in keys]
    df = spark.createDataFrame(rows, "k long, flag boolean")
    got = {r.k: r.position for r in number_rows(df, "k", prefix=("flag",), width=97).collect()}
    want = {r.k: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy("flag", "k"))).collect()}
    assert got == want


def test_number_rows_within_groups(spark):
    rows = [(g, k) for g in ("x", "y") for k in range(0, 500, 3)]
    df = spark.createDataFrame(rows, "g string, k long")
    got = {(r.g, r.k): r.n for r in number_rows(df, "k", within=("g",), name="n", width=10).collect()}
    assert all(got[(g, k)] == k // 3 + 1 for g, k in rows)


@pytest.mark.parametrize("width", [None, 1, 3, 1000])
def test_running_sums_brute_force(spark, width):
    rng = random.Random(7)
    keys = rng.sample(range(-500, 500), 120)
    rows = [(k, rng.randint(-5, 9), rng.choice([0, 1, 2])) for k in keys]
    df = spark.createDataFrame(rows, "k long, a long, b long")
    got = {r.k: (r.a_to_date, r.b_to_date) for r in running_sums(df, "k", ["a", "b"], width=width).collect()}
    ordered = sorted(rows)
    want = {}
    for i, (k, _, _) in enumerate(ordered):
        want[k] = (sum(r[1] for r in ordered[: i + 1]), sum(r[2] for r in ordered[: i + 1]))
    assert got == want
