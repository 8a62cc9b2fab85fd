from callscore.functions.numbers import first_number, padded_vector, reply_numbers
from pyspark.sql import functions as F

# Reply texts made up for the test, as a model might write them, with the scores they must give.
CASES = [
    ("Score: -1", -1, [-1, 0, 0, 0, 0, 0, 0]),
    ("+2", 2, [2, 0, 0, 0, 0, 0, 0]),
    ("1,-2,0,2,1,-1,0,2", 1, [1, -2, 0, 2, 1, -1, 0]),
    ("Q3 2022: 1", 3, [3, 2022, 1, 0, 0, 0, 0]),
    ("1.5", 1, [1, 5, 0, 0, 0, 0, 0]),
    ("1-2", 1, [1, -2, 0, 0, 0, 0, 0]),
    ("1. A: -2 2. B: 1", 1, [1, -2, 2, 1, 0, 0, 0]),
    ("−2", 2, [2, 0, 0, 0, 0, 0, 0]),
    ("none", 0, [0] * 7),
    ("", 0, [0] * 7),
    (None, 0, [0] * 7),
    ("99999999999999999999", 0, [0] * 7),
    ("--3", -3, [-3, 0, 0, 0, 0, 0, 0]),
    ("٣ arabic-indic digit", 0, [0] * 7),
]


def test_reply_extraction_golden(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, reply string")
    nums = reply_numbers(F.col("reply"))
    rows = df.select("i", first_number(nums).alias("s"), padded_vector(nums).alias("v")).collect()
    for r in rows:
        _, score, vec = CASES[r.i]
        assert r.s == score, CASES[r.i]
        assert list(r.v) == vec, CASES[r.i]
