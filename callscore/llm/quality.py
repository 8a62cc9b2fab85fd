"""Quality rules: simple text counts, then likelihood ratios of hashed n-grams.

The ratios compare two multinomials over hashed n-grams: one of trusted
documents, one of the whole corpus.  There are n-grams of lower-cased words,
which tell what is written, and of word shapes, in which letters and digits
shrink to one sign and plain words in a row to one word: what remains is how a
text is written (punctuation, symbols, lists), in any language.  Each kind has
its own ratio, so that many normal words don't outweigh symbols.  All steps
are built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
#: Hash buckets for pairs of shapes, and after them those for pairs of words.
SHAPE_BUCKETS, WORD_BUCKETS = 4096, 65_536
#: Trusted documents that the target multinomial is taken from; which ones depends on their ids alone.
TRUSTED_DOCUMENTS = 20_000
#: Documents whose mean log ratio per pair of shapes or of words lies below these are rejected.
LEAST_RATIO, LEAST_WORD_RATIO = -1.0, -0.4


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _with_words(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs``, the text's ``shapes`` of words and its lower-cased ``plain_words``.

    Pairs are built from these columns in a later step: built from the
    expressions themselves, each text would be split once for either side.
    """
    shape = F.regexp_replace(_text(), r"[\p{L}\p{Nd}]++", "a")
    return docs.select(*columns, _words(F.regexp_replace(shape, r"(?:a[ \n])++", "a ")).alias("shapes"),
                       F.array_remove(F.split(F.lower(_text()), r"[^\p{L}\p{M}\p{Nd}]++"), "").alias("plain_words"))


def _following(words: str) -> Column:
    """The word after each one; the last has none and is hashed alone."""
    return F.slice(words, 2, 2_000_000_000)


def _bucket(one: Column, other: Column, buckets: int) -> Column:
    """The pair's hash bucket; ``buckets`` is a power of two."""
    return F.hash(one, other).bitwiseAND(F.lit(buckets - 1))


def _buckets(words: str, buckets: int) -> Column:
    return F.zip_with(words, _following(words), lambda one, other: _bucket(one, other, buckets))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``counts`` of what the rules look at.

    Words are runs without ASCII white space.  ``n_words``; ``word_chars``,
    their characters; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of five that occur twice or more in
    the text, the first included.  A null text counts as empty.
    """
    lines = F.filter(F.split(_text(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(F.struct(*docs.columns).alias("document"), _words(_text()).alias("words"), lines.alias("lines"),
                      F.length(F.regexp_replace(_text(), rf"[^{SYMBOLS}]+", "")).alias("n_symbols"))
    size = F.size("words")
    fives = F.arrays_zip("hashes", *(F.slice("hashes", first, 2_000_000_000) for first in range(2, 6)))
    windows = F.transform(F.slice(fives, 1, F.greatest(F.lit(0), F.size("hashes") - 4)), lambda five: F.xxhash64(five))
    out = out.select("document", "n_symbols", size.alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
                     (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                     F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    out = out.withColumn("windows", windows)
    # Most texts repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.sort_array(F.transform("windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    out = out.withColumn("places", F.when(repeats, places))
    again = F.expr("""sort_array(transform(filter(places, (p, i) ->
        (i > 0 and places[i - 1].value = p.value) or (i + 1 < size(places) and places[i + 1].value = p.value)), p -> p.at))""")
    covered = F.aggregate(again, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")), lambda done, at: F.struct(
        (done["total"] + at + 5 - F.greatest(done["end"], at)).alias("total"), (at + 5).alias("end")), lambda done: done["total"])
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines"
    out = out.select("document", *names, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))
    counts = F.struct(*(F.col(c).cast("long").alias(c) for c in (*names, "n_repeat_words")))
    return out.select("document", counts.alias("counts")).select("document.*", "counts")


def bucket_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Log ratio of trusted to corpus frequency for each hash bucket, all documents counted.

    ``labels`` marks trusted documents by ``quality`` 1.  Buckets that
    neither side has, and all if nothing is trusted, get 0.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("trusted_id")).distinct()
    trusted = trusted.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_DOCUMENTS)
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), F.col("doc_id") == F.col("trusted_id"), "left")
    pairs = F.concat(*(F.arrays_zip(F.col(words).alias("one"), _following(words).alias("other")) for words in ("shapes", "plain_words")))
    found = _with_words(marked, "trusted_id").select("trusted_id", F.size("shapes").alias("n_shapes"), F.posexplode(pairs).alias("at", "pair"))
    pair = F.col("pair.one"), F.col("pair.other")
    found = found.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
                         F.when(F.col("at") < F.col("n_shapes"), _bucket(*pair, SHAPE_BUCKETS)).otherwise(_bucket(*pair, WORD_BUCKETS) + SHAPE_BUCKETS).alias("bucket"))
    rows = found.groupBy("bucket").agg(F.count("*"), F.sum("trusted")).collect()  # one row per bucket at most
    ratios = [0.0] * (SHAPE_BUCKETS + WORD_BUCKETS)
    for kind in ([r for r in rows if r[0] < SHAPE_BUCKETS], [r for r in rows if r[0] >= SHAPE_BUCKETS]):
        every, target = sum(r[1] for r in kind), sum(r[2] for r in kind)
        if target:
            scale = every / target  # one trusted n-gram stands for so many; added to both sides, it damps rare buckets
            for bucket, n, own in kind:
                ratios[bucket] = math.log((own * scale + scale) / (n + scale))
    return ratios


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the struct columns ``counts``, see ``text_counts``, and ``verdict``.

    ``verdict.base_failed``: fewer than 10 words, or over a fifth of them in
    repeated windows.  ``verdict.ratio`` and ``verdict.word_ratio``: mean log
    ratio of the text's pairs of shapes and of words, 0 without any.
    ``verdict.kept``: no rule rejects it.
    """
    ratios = bucket_ratios(docs, labels)
    judged = _with_words(text_counts(docs), F.struct(*docs.columns).alias("document"), "counts").select(
        "document", "counts", _buckets("shapes", SHAPE_BUCKETS).alias("shape_buckets"), _buckets("plain_words", WORD_BUCKETS).alias("word_buckets"))

    def mean(buckets: str, ratios: list[float]) -> Column:
        known = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
        total = F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + F.get(known, bucket))
        return F.when(F.size(buckets) > 0, total / F.size(buckets)).otherwise(0.0)

    failed = (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))
    judged = judged.select("document", "counts", failed.alias("failed"),
                           mean("shape_buckets", ratios[:SHAPE_BUCKETS]).alias("ratio"), mean("word_buckets", ratios[SHAPE_BUCKETS:]).alias("word_ratio"))
    kept = ~F.col("failed") & (F.col("ratio") >= LEAST_RATIO) & (F.col("word_ratio") >= LEAST_WORD_RATIO)
    verdict = F.struct(F.col("failed").alias("base_failed"), "ratio", "word_ratio", kept.alias("kept"))
    return judged.select("document", "counts", verdict.alias("verdict")).select("document.*", "counts", "verdict")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, with all columns, without the documents that a rule rejects.

    The kept rows come out of a generator: the optimizer would move a filter
    below the steps that build the verdict and repeat them for every word.
    """
    # Packed, so that no column's name can meet one of the judgement.
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    judged = judge_quality(packed, labels)
    return judged.select(F.explode(F.when(F.col("verdict.kept"), F.array("row"))).alias("kept_row")).select("kept_row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document, with the table's labels naming trusted ones."""
    judged = judge_quality(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                           read_table(spark, base_dir, "labels", ["doc_id", "quality"]))
    return judged.select("doc_id", "counts.*", "verdict.base_failed", "verdict.kept", "verdict.ratio", "verdict.word_ratio")
