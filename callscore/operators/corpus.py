"""The document corpus: which documents are usable, scored, or missing a stage.

Document paths are written by different tools, some with '\\' as separator;
these operators compare paths after turning every '\\' into '/'.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscore.functions.text import (
    BYTE_ORDER_MARK,
    LEADING_SPACE_PATTERN,
    WORD_PATTERN,
    base_name,
    call_document_path,
    code_points,
    is_blank,
    normalize_path,
    utf8_bytes,
    word_count,
)
from callscore.operators.assemble import call_stats
from callscore.rubric import SCORING_TASKS

FAILED_PREFIX = "TRANSLATION FAILED:"


def _without_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def document_problem(text: Column) -> Column:
    """'empty', 'failed' or null for a usable translation.

    Empty means no character other than white space after an optional
    leading byte-order mark; failed means the stored failure message,
    after that mark and any leading white space.
    """
    body = _without_bom(text)
    stripped = F.regexp_replace(body, LEADING_SPACE_PATTERN, "")
    return F.when(~F.coalesce(body.rlike(WORD_PATTERN), F.lit(False)), F.lit("empty")).when(
        stripped.startswith(FAILED_PREFIX), F.lit("failed")
    )


def failed_translations(docs: DataFrame) -> DataFrame:
    """Documents that are not real translations, with the reason and their length."""
    flagged = docs.select("doc_path", document_problem(F.col("text")).alias("reason"), code_points(F.col("text")).alias("n_chars"))
    return flagged.where(F.col("reason").isNotNull())


def good_documents(docs: DataFrame) -> DataFrame:
    """Documents fit for scoring: the complement of ``failed_translations``."""
    return docs.where(document_problem(F.col("text")).isNull())


def unscored_documents(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Corpus documents without any score row, paths compared normalized."""
    scored = scores.select(normalize_path(F.col("doc_path")).alias("key")).distinct()
    keyed = docs.select("doc_path", normalize_path(F.col("doc_path")).alias("key"), code_points(F.col("text")).alias("n_chars"))
    return keyed.join(scored, "key", "left_anti").select("doc_path", "n_chars")


def scoring_worklist(docs: DataFrame, calls: DataFrame, tasks: tuple[str, ...] = SCORING_TASKS) -> DataFrame:
    """(document, scoring task) pairs that still need a model call.

    A task is done when it has an ok or blocked request.  Empty and failed
    documents are never listed.
    """
    text = F.col("text")
    usable = docs.where(~is_blank(text) & ~F.coalesce(text.startswith(FAILED_PREFIX), F.lit(False)))
    pairs = usable.select(
        "doc_path",
        normalize_path(F.col("doc_path")).alias("key"),
        F.explode(F.array(*[F.lit(t) for t in tasks])).alias("task"),
    )
    history = (
        calls.where(F.col("task").isin(*tasks))
        .groupBy(normalize_path(F.col("doc_path")).alias("key"), "task")
        .agg(
            F.count(F.lit(1)).cast("long").alias("attempts_so_far"),
            F.max(F.struct("request_id", "outcome")).alias("last"),
            F.max(F.col("outcome").isin("ok", "blocked").cast("int")).alias("done"),
        )
    )
    joined = pairs.join(history, ["key", "task"], "left").where(F.coalesce(F.col("done"), F.lit(0)) == 0)
    return joined.select(
        "doc_path",
        "task",
        F.coalesce(F.col("attempts_so_far"), F.lit(0)).cast("long").alias("attempts_so_far"),
        F.col("last.outcome").alias("last_outcome"),
    )


STAGES = ("call", "document", "model_calls", "score")


def corpus_reconciliation(segments: DataFrame, docs: DataFrame, calls: DataFrame, scores: DataFrame) -> DataFrame:
    """Every known document key with the stages it appears in.

    The four sources are tagged and unioned, then reduced by one aggregate
    per key; map-side combining shrinks the segment side to one row per
    call and partition before the shuffle.
    """

    def tagged(df: DataFrame, key: Column, stage: str, counts: bool = False) -> DataFrame:
        flags = [F.lit(s == stage).alias(f"has_{s}") for s in STAGES]
        n = F.lit(1 if counts else 0).cast("long").alias("n_score_rows")
        return df.select(normalize_path(key).alias("key_path"), *flags, n)

    union = (
        tagged(segments, call_document_path(F.col("file_id")), "call")
        .unionByName(tagged(docs, F.col("doc_path"), "document"))
        .unionByName(tagged(calls, F.col("doc_path"), "model_calls"))
        .unionByName(tagged(scores, F.col("doc_path"), "score", counts=True))
    )
    merged = union.groupBy("key_path").agg(
        *[F.bool_or(f"has_{s}").alias(f"has_{s}") for s in STAGES], F.sum("n_score_rows").cast("long").alias("n_score_rows")
    )
    stage = F.lit("complete")
    for s in reversed(STAGES):
        stage = F.when(~F.col(f"has_{s}"), F.lit(s)).otherwise(stage)
    return merged.select(
        "key_path", "has_call", F.col("has_document"), F.col("has_model_calls"), F.col("has_score"), "n_score_rows", stage.alias("stage")
    )


def glob_regex(pattern: str) -> str:
    """Regex for a file-name pattern where '*' matches any characters."""
    return r"\A" + ".*".join(re.escape(part) for part in pattern.split("*")) + r"\z"


def select_documents(docs: DataFrame, folder: str = "transcripts", pattern: str = "*.txt") -> DataFrame:
    """Documents directly in ``folder`` whose file name matches ``pattern``.

    Paths are normalized, '\\r\\n' becomes '\\n' and nothing else changes;
    n_bytes is the UTF-8 length of the returned text.
    """
    path = normalize_path(F.col("doc_path"))
    parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    text = F.regexp_replace(F.col("text"), "\r\n", "\n")
    kept = docs.where((parent == F.lit(folder)) & base_name(path).rlike(glob_regex(pattern)))
    return kept.select(path.alias("doc_path"), text.alias("text")).withColumn("n_bytes", utf8_bytes(F.col("text")))


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """File count, total UTF-8 bytes and an order-free 128-bit content digest.

    Each (path, text) pair is hashed with MD5 over a length-prefixed
    encoding; the two 64-bit halves are summed as decimals across rows, so
    the digest ignores row order and partitioning.  Null differs from empty.
    """
    path = F.col("doc_path")
    named = F.coalesce(F.concat(F.length(path).cast("string"), F.lit(":"), path), F.lit("null"))
    h = F.md5(F.concat(named, F.coalesce(F.concat(F.lit("="), F.col("text")), F.lit(""))))
    hi = F.conv(F.substring(h, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(h, 17, 16), 16, 10).cast("decimal(20,0)")
    agg = docs.agg(
        F.count(F.lit(1)).cast("long").alias("n_files"),
        F.coalesce(F.sum(utf8_bytes(F.col("text"))), F.lit(0)).cast("long").alias("size_bytes"),
        F.coalesce(F.sum(hi), F.lit(0)).alias("hi"),
        F.coalesce(F.sum(lo), F.lit(0)).alias("lo"),
    )
    digest = F.concat(F.lit("md5sum:"), F.col("n_files").cast("string"), F.lit(":"), F.col("hi").cast("string"), F.lit(":"), F.col("lo").cast("string"))
    return agg.select(digest.alias("digest"), "size_bytes", "n_files")


def translation_coverage(
    segments: DataFrame,
    docs: DataFrame,
    low: float = 0.5,
    high: float = 2.0,
    folder: str = "transcripts",
    lang: str = "NO",
) -> DataFrame:
    """Each call's translated document measured against its source transcript by words.

    A translation far shorter than its source was probably cut off, one far
    longer probably carries extra text.  For every call with text:
    call_id, doc_path, source_words (summed per segment, so no text is
    shuffled), doc_words, word_ratio (doc over source) and status:
    'no_document', 'empty' or 'failed' (as in ``failed_translations``),
    'short' below ``low``, 'long' above ``high`` or when the source has
    no words, else 'ok'; word_ratio is null for a source without words.  When several
    stored documents share the call's path after separator normalization,
    the one with the most words counts.
    """
    calls = call_stats(segments).select(
        "call_id", call_document_path(F.col("call_id"), folder, lang).alias("doc_path"), F.col("word_count").alias("source_words")
    )
    text = F.col("text")
    measured = docs.select(
        normalize_path(F.col("doc_path")).alias("doc_path"),
        F.struct(
            word_count(text).cast("long").alias("doc_words"),
            F.col("doc_path").alias("stored_path"),
            document_problem(text).alias("problem"),
        ).alias("doc"),
    )
    chosen = measured.groupBy("doc_path").agg(F.max("doc").alias("doc"))
    ratio = F.when(F.col("source_words") > 0, F.col("doc.doc_words") / F.col("source_words"))
    status = (
        F.when(F.col("doc").isNull(), F.lit("no_document"))
        .when(F.col("doc.problem").isNotNull(), F.col("doc.problem"))
        .when(F.col("source_words") == 0, F.lit("long"))
        .when(ratio < F.lit(low), F.lit("short"))
        .when(ratio > F.lit(high), F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    return calls.join(chosen, "doc_path", "left").select(
        "call_id",
        "doc_path",
        F.col("source_words").cast("long").alias("source_words"),
        F.col("doc.doc_words").alias("doc_words"),
        ratio.alias("word_ratio"),
        status.alias("status"),
    )
