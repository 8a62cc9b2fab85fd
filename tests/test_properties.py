import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callscore.functions.numbers import padded_vector, reply_numbers
from callscore.functions.text import is_blank, word_count

# Characters that stress white-space and digit handling: ASCII and Unicode
# spaces, separators, signs, digits and their look-alikes.
ALPHABET = st.sampled_from(list("ab1-2+ 9\t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2000\u2028\u202f\u3000\u200b−٣.,:"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def python_numbers(reply):
    out = []
    for m in re.finditer(r"-?[0-9]+", reply or "", flags=re.ASCII):
        value = int(m.group(0))
        out.append(value if -(2**63) <= value < 2**63 else 0)
    return out


@SETTINGS
@given(TEXTS)
def test_word_count_and_blank_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", word_count(F.col("t")).alias("n"), is_blank(F.col("t")).alias("b")).collect()
    for r in rows:
        assert r.n == len(texts[r.i].split())
        assert r.b == (texts[r.i].strip() == "")


@SETTINGS
@given(TEXTS)
def test_reply_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    nums = reply_numbers(F.col("t"))
    rows = df.select("i", nums.alias("n"), padded_vector(nums).alias("v")).collect()
    for r in rows:
        expected = python_numbers(texts[r.i])
        assert list(r.n) == expected
        assert len(r.v) == 7 and list(r.v) == (expected + [0] * 7)[:7]
