"""Jobs over the stored score table and the reports built from it.

None of these calls the model: they all read the score rows written by a
scoring run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.operators import scores as ops
from callscore.plans.assembly import WORD_COUNT_SQL
from callscore.rubric import CATEGORIES, DRIVERS
from callscore.session import source_tag
from callscore.sources.store import VersionedTable
from callscore.sources.tables import read_table

_DRIVER_LIST = ", ".join(DRIVERS)


def _scores(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "score_rows", columns)


def _driver_means_sql() -> str:
    rows = " UNION ALL ".join(
        f"SELECT {i} AS reply_index, '{d}' AS driver, avg({d}) AS mean_score FROM score_rows" for i, d in enumerate(DRIVERS)
    )
    return f"WITH m AS ({rows}) SELECT row_number() OVER (ORDER BY mean_score ASC NULLS LAST, reply_index) AS position, * FROM m"


DRIVER_REPORT_SQL = f"""
WITH r AS ({_driver_means_sql()})
SELECT position, driver, mean_score, CASE WHEN mean_score < 0 THEN 'Negative' ELSE 'Positive' END AS polarity FROM r
"""


def driver_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven drivers ranked by mean score, weakest first."""
    return ops.driver_report(_scores(spark, base_dir, list(DRIVERS)))


DRIVER_LABELS_SQL = f"""
WITH r AS ({_driver_means_sql()})
SELECT driver, mean_score,
       coalesce(printf('%.2f', round_even(mean_score, 2)), '') AS mean_label,
       CASE WHEN mean_score IS NULL THEN ''
            WHEN round_even(mean_score, 0) > 0 THEN '+' || CAST(CAST(round_even(mean_score, 0) AS BIGINT) AS VARCHAR)
            ELSE CAST(CAST(round_even(mean_score, 0) AS BIGINT) AS VARCHAR) END AS score_label,
       'Kategori: ' || driver AS category_label,
       CASE WHEN mean_score < 0 THEN 'Negative' ELSE 'Positive' END AS polarity
FROM r
"""


def driver_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels of the driver report."""
    return ops.driver_labels(_scores(spark, base_dir, list(DRIVERS)))


STABILITY_DISTRIBUTION_SQL = """
WITH bins AS (SELECT range AS score FROM range(-2, 3)),
c AS (SELECT stability AS score, count(*) AS n FROM score_rows WHERE stability BETWEEN -2 AND 2 GROUP BY 1),
j AS (SELECT bins.score, coalesce(c.n, 0) AS n_documents FROM bins LEFT JOIN c USING (score))
SELECT score, n_documents,
       CASE WHEN sum(n_documents) OVER () > 0 THEN n_documents / sum(n_documents) OVER () ELSE 0.0 END AS share
FROM j
"""


CATEGORY_DISTRIBUTION_SQL = f"""
WITH l AS ({" UNION ALL ".join(f"SELECT '{c}' AS category, {c} AS score FROM score_rows" for c in CATEGORIES)}),
cats AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in CATEGORIES)}) AS t(category)),
grid AS (SELECT category, range AS score FROM cats, range(-2, 3)),
c AS (SELECT category, score, count(*) AS n FROM l WHERE score BETWEEN -2 AND 2 GROUP BY 1, 2),
j AS (SELECT grid.category, grid.score, coalesce(c.n, 0) AS n FROM grid LEFT JOIN c USING (category, score))
SELECT category, score::BIGINT AS score, n::BIGINT AS n_rows,
       CASE WHEN sum(n) OVER (PARTITION BY category) > 0 THEN n / sum(n) OVER (PARTITION BY category) ELSE 0.0 END AS share
FROM j
"""


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score rows per category and score -2..+2, empty bins kept.

    The stability histogram extended to every driver: how the model spreads
    its scores per category shows a driver it always scores the same way.
    """
    return ops.category_distribution(_scores(spark, base_dir, list(CATEGORIES)))


def stability_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per stability score -2..+2, empty bins kept."""
    return ops.stability_distribution(_scores(spark, base_dir, ["stability"]))


SCORE_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT doc_path) AS n_documents,
       {", ".join(f"avg({c}) AS mean_{c}" for c in ("stability", *DRIVERS))}
FROM score_rows
"""


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of run statistics over the score table."""
    return ops.score_summary(_scores(spark, base_dir, ["doc_path", "stability", *DRIVERS]))


_VALS = ("stability", *DRIVERS)
SCORE_SUMMARY_BY_MODEL_SQL = f"""
SELECT model_name, count(*) AS n_rows,
       {", ".join(f"avg({c}) AS mean_{c}" for c in _VALS)},
       CASE WHEN sum({" + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in _VALS)}) > 0
            THEN sum({" + ".join(f"CAST({c} IS NOT NULL AND {c} NOT BETWEEN -2 AND 2 AS INT)" for c in _VALS)})
                 / sum({" + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in _VALS)})
            ELSE 0.0 END AS off_scale_share
FROM score_rows GROUP BY model_name
"""


def score_summary_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, means and off-scale share per scoring model."""
    return ops.score_summary_by_model(_scores(spark, base_dir, ["model_name", "stability", *DRIVERS]))


SCORE_LONG_SQL = " UNION ALL ".join(
    f"SELECT seq, doc_path, {i} AS position, '{c}' AS category, {c} AS model_score FROM score_rows"
    for i, c in enumerate(CATEGORIES)
)


def score_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per score row and category."""
    return ops.score_long(_scores(spark, base_dir, ["seq", "doc_path", *CATEGORIES]))


FIRST_SCORES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq) AS rn FROM score_rows
) WHERE rn = 1
"""


def first_scores(spark: SparkSession, base_dir: str, doc_path: str | None = None) -> DataFrame:
    """The first written score row of each document."""
    return ops.first_scores(_scores(spark, base_dir), doc_path)


CURRENT_SCORES_SQL = """
SELECT doc_path, seq, macro, supply_chain, production_quality, competence, demand, pricing_power,
       strategy_execution, stability, model_name, scored_at, n_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq DESC) AS rn,
         count(*) OVER (PARTITION BY doc_path) AS n_versions
  FROM score_rows
) WHERE rn = 1
"""


def upsert_current_scores(spark: SparkSession, rows: DataFrame, name: str = "current_scores") -> DataFrame:
    """Merges score rows into the stored current table keyed by doc_path.

    Rows whose seq was merged before are skipped, so re-running a batch
    changes nothing and batches may come in any order.  The merge reads the
    stored table and the new rows once and writes a new version.
    """
    table = VersionedTable(spark, name)
    seen = table.committed_keys()
    fresh = rows if seen is None else rows.join(seen, "seq", "left_anti")
    fresh = fresh.dropDuplicates(["seq"])
    batch = ops.current_scores(fresh)
    stored = table.read()
    if stored is None:
        merged = batch
    else:
        both = stored.unionByName(batch)
        cols = [c for c in batch.columns if c not in ("doc_path", "seq", "n_versions")]
        merged = both.groupBy("doc_path").agg(
            F.max(F.struct("seq", *cols)).alias("row"), F.sum("n_versions").cast("long").alias("n_versions")
        ).select("doc_path", "row.*", "n_versions").select(*batch.columns)
    return table.commit_and_read(merged, keys=fresh.select("seq"))


def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest score row per document with its version count, kept as a stored table."""
    return upsert_current_scores(spark, _scores(spark, base_dir), name=f"current_scores-{source_tag(base_dir)}")


def _long_sql(source: str, cols: str) -> str:
    return " UNION ALL ".join(f"SELECT {cols}, '{c}' AS category, {c} AS score FROM {source}" for c in CATEGORIES)


RESCORING_CHANGES_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq) rn,
                                 count(*) OVER (PARTITION BY doc_path) n FROM score_rows) WHERE rn = 1 AND n >= 2),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq DESC) rn FROM score_rows) WHERE rn = 1),
fa AS ({_long_sql("f", "doc_path, seq")}),
la AS ({_long_sql("l", "doc_path, seq")})
SELECT a.doc_path, a.category, a.seq AS first_seq, b.seq AS latest_seq, a.score AS first_score, b.score AS latest_score,
       b.score - a.score AS delta
FROM fa a JOIN la b ON a.doc_path = b.doc_path AND a.category = b.category
WHERE a.score IS DISTINCT FROM b.score
"""


def rescoring_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories that changed between a document's first and latest scoring."""
    return ops.rescoring_changes(_scores(spark, base_dir, ["seq", "doc_path", *CATEGORIES]))


RESCORING_CONSISTENCY_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq) rn,
                                 count(*) OVER (PARTITION BY doc_path) n FROM score_rows) WHERE rn = 1 AND n >= 2),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq DESC) rn FROM score_rows) WHERE rn = 1),
fa AS ({_long_sql("f", "doc_path")}),
la AS ({_long_sql("l", "doc_path")}),
p AS (SELECT a.category, a.score AS s0, b.score AS s1,
             coalesce(a.score BETWEEN -2 AND 2 AND b.score BETWEEN -2 AND 2, false) AS cmp
      FROM fa a JOIN la b ON a.doc_path = b.doc_path AND a.category = b.category),
g AS (SELECT category, count(*) AS n_documents,
             count(*) FILTER (WHERE cmp) AS n_compared,
             count(*) FILTER (WHERE cmp AND s1 <> s0) AS n_changed,
             count(*) FILTER (WHERE cmp AND s1 > s0) AS n_up,
             count(*) FILTER (WHERE cmp AND s1 < s0) AS n_down,
             count(*) FILTER (WHERE NOT cmp) AS n_skipped,
             avg(abs(s1 - s0)) FILTER (WHERE cmp) AS mean_abs_delta
      FROM p GROUP BY category),
r AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(CATEGORIES))}) t(pos, category))
SELECT r.category,
       coalesce(g.n_documents, 0)::BIGINT AS n_documents, coalesce(g.n_compared, 0)::BIGINT AS n_compared,
       coalesce(g.n_changed, 0)::BIGINT AS n_changed, coalesce(g.n_up, 0)::BIGINT AS n_up,
       coalesce(g.n_down, 0)::BIGINT AS n_down, coalesce(g.n_skipped, 0)::BIGINT AS n_skipped,
       CASE WHEN g.n_compared > 0 THEN (g.n_compared - g.n_changed) / g.n_compared END AS share_unchanged,
       g.mean_abs_delta
FROM r LEFT JOIN g ON g.category = r.category
"""


def rescoring_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, how often a rescoring keeps the first score, and by how much it moves.

    A model that scores one document differently each time cannot be
    trusted on any single run; this is its test-retest check, read from the
    documents that were scored more than once.
    """
    return ops.rescoring_consistency(_scores(spark, base_dir, ["seq", "doc_path", *CATEGORIES]))


DISTINCT_DOCUMENTS_SQL = """
SELECT row_number() OVER (ORDER BY first_seq) AS position, doc_path, first_seq, n_rows
FROM (SELECT doc_path, min(seq) AS first_seq, count(*) AS n_rows FROM score_rows GROUP BY doc_path)
"""


def distinct_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct scored paths in order of first appearance."""
    return ops.distinct_documents(_scores(spark, base_dir, ["seq", "doc_path"]))


SCORE_DRIFT_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', CAST(timezone('UTC', scored_at) AS DATE)) AS DATE) AS week, model_name,
       count(*) AS n_rows, {", ".join(f"avg({c}) AS mean_{c}" for c in ("stability", *DRIVERS))}
FROM score_rows GROUP BY 1, 2
"""


def score_drift_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly means of every score column per model, to watch for drift."""
    return ops.score_drift_weekly(_scores(spark, base_dir, ["scored_at", "model_name", "stability", *DRIVERS]))


SCORES_BY_DOCUMENT_LENGTH_SQL = f"""
WITH l AS (SELECT replace(doc_path, '\\', '/') AS key, max({WORD_COUNT_SQL.format(col="text")}) AS words
           FROM transcript_docs GROUP BY 1),
j AS (SELECT s.*, l.words,
             CASE WHEN l.words IS NULL THEN 4 WHEN l.words < 1000 THEN 0 WHEN l.words < 5000 THEN 1
                  WHEN l.words < 20000 THEN 2 ELSE 3 END AS band_order
      FROM score_rows s LEFT JOIN l ON l.key = replace(s.doc_path, '\\', '/'))
SELECT (['<1000', '1000-4999', '5000-19999', '20000+', 'no_document'])[band_order + 1] AS band,
       band_order::BIGINT AS band_order, count(*)::BIGINT AS n_rows, count(DISTINCT doc_path)::BIGINT AS n_documents,
       avg(words) AS mean_words, {", ".join(f"avg({c}) AS mean_{c}" for c in CATEGORIES)}
FROM j GROUP BY band_order
"""


def scores_by_document_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scores per band of document length in words.

    A model that rates long transcripts systematically higher or lower than
    short ones is measuring length, not the business; this shows whether it
    does.
    """
    return ops.scores_by_document_length(
        _scores(spark, base_dir, ["doc_path", *CATEGORIES]), read_table(spark, base_dir, "transcript_docs", ["doc_path", "text"])
    )


DRIVER_STABILITY_CORRELATION_SQL = " UNION ALL ".join(
    f"""
SELECT '{d}' AS driver, n::BIGINT AS n_documents,
       CASE WHEN n >= 2 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
            THEN (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS correlation
FROM (
  SELECT count(*)::DOUBLE AS n, sum(x)::DOUBLE AS sx, sum(y)::DOUBLE AS sy, sum(x * x)::DOUBLE AS sxx,
         sum(y * y)::DOUBLE AS syy, sum(x * y)::DOUBLE AS sxy
  FROM (SELECT {d} AS x, stability AS y
        FROM (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY seq DESC) AS rn FROM score_rows)
        WHERE rn = 1)
  WHERE x BETWEEN -2 AND 2 AND y BETWEEN -2 AND 2
)"""
    for d in DRIVERS
)


def driver_stability_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each driver moves with the overall stability score.

    A driver that tracks stability closely adds little of its own; one that
    does not may be scored without regard to the overall picture.
    """
    return ops.driver_stability_correlation(_scores(spark, base_dir, ["seq", "doc_path", "stability", *DRIVERS]))


STALE_SCORES_SQL = """
WITH s AS (SELECT replace(doc_path, '\\', '/') AS key, max(scored_at) AS last_scored_at, count(*)::BIGINT AS n_score_rows
           FROM score_rows GROUP BY 1)
SELECT d.doc_path, d.modified_at, s.last_scored_at, s.n_score_rows,
       (epoch_us(d.modified_at) - epoch_us(s.last_scored_at)) / 3600000000.0 AS stale_hours
FROM transcript_docs d JOIN s ON s.key = replace(d.doc_path, '\\', '/')
WHERE d.modified_at > s.last_scored_at
"""


def stale_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents edited after their latest score, to queue for scoring again."""
    return ops.stale_scores(
        _scores(spark, base_dir, ["doc_path", "scored_at"]),
        read_table(spark, base_dir, "transcript_docs", ["doc_path", "modified_at"]),
    )
