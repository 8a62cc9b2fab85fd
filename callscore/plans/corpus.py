"""Jobs over the document corpus and its exports: checks, manifests, CSVs and run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscore.operators import corpus as ops
from callscore.operators.assemble import normalize_segments
from callscore.operators.scores import run_metrics, score_file_report
from callscore.plans.assembly import WORD_COUNT_SQL
from callscore.rubric import DRIVERS
from callscore.session import table_path
from callscore.sources import csv_io
from callscore.sources.runs import log_run
from callscore.sources.store import VersionedTable
from callscore.sources.tables import read_table


def _docs(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "transcript_docs", columns)


_NORM = "replace({c}, '\\', '/')"
_WS_CLASS = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"

FAILED_TRANSLATIONS_SQL = rf"""
WITH d AS (SELECT doc_path, text, regexp_replace(text, '^\x{{feff}}', '') AS body FROM transcript_docs),
r AS (SELECT doc_path, length(text) AS n_chars,
             CASE WHEN NOT regexp_matches(body, '[^\s\p{{Z}}\x0b\x1c-\x1f\x{{85}}]') THEN 'empty'
                  WHEN starts_with(regexp_replace(body, '^{_WS_CLASS}*', ''), 'TRANSLATION FAILED:') THEN 'failed' END AS reason
      FROM d)
SELECT doc_path, reason, n_chars FROM r WHERE reason IS NOT NULL
"""


def failed_translations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that are empty or stored failure messages, kept in a quarantine table.

    The good documents are stored beside it as the input of the next scoring run.
    """
    docs = _docs(spark, base_dir, ["doc_path", "text"])
    bad = VersionedTable(spark, "document_quarantine").commit_and_read(ops.failed_translations(docs))
    VersionedTable(spark, "scorable_documents").commit(ops.good_documents(docs))
    return bad


UNSCORED_DOCUMENTS_SQL = f"""
SELECT doc_path, length(text) AS n_chars FROM transcript_docs
WHERE {_NORM.format(c='doc_path')} NOT IN (SELECT {_NORM.format(c='doc_path')} FROM score_rows)
"""


def unscored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus documents without a score row."""
    return ops.unscored_documents(_docs(spark, base_dir, ["doc_path", "text"]), read_table(spark, base_dir, "score_rows", ["doc_path"]))


SCORING_WORKLIST_SQL = rf"""
WITH d AS (SELECT doc_path, {_NORM.format(c='doc_path')} AS k FROM transcript_docs
           WHERE regexp_matches(text, '[^\s\p{{Z}}\x0b\x1c-\x1f\x{{85}}]') AND NOT starts_with(text, 'TRANSLATION FAILED:')),
t AS (SELECT * FROM (VALUES ('stability'), ('drivers')) AS v(task)),
h AS (SELECT {_NORM.format(c='doc_path')} AS k, task, count(*) AS n, arg_max(outcome, request_id) AS last_outcome,
             bool_or(outcome IN ('ok', 'blocked')) AS done
      FROM model_calls WHERE task IN ('stability', 'drivers') GROUP BY 1, 2)
SELECT d.doc_path, t.task, coalesce(h.n, 0) AS attempts_so_far, h.last_outcome
FROM d CROSS JOIN t LEFT JOIN h ON h.k = d.k AND h.task = t.task
WHERE NOT coalesce(h.done, false)
"""


def scoring_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and scoring tasks that still need a model call after a partial run."""
    calls = read_table(spark, base_dir, "model_calls", ["request_id", "doc_path", "task", "outcome"])
    return ops.scoring_worklist(_docs(spark, base_dir, ["doc_path", "text"]), calls)


CORPUS_RECONCILIATION_SQL = f"""
WITH k AS (
  SELECT 'transcripts/transcript_NO_' || file_id || '.txt' AS key_path, 1 AS c, 0 AS d, 0 AS m, 0 AS s FROM speech_segments
  UNION ALL SELECT {_NORM.format(c='doc_path')}, 0, 1, 0, 0 FROM transcript_docs
  UNION ALL SELECT {_NORM.format(c='doc_path')}, 0, 0, 1, 0 FROM model_calls
  UNION ALL SELECT {_NORM.format(c='doc_path')}, 0, 0, 0, 1 FROM score_rows),
g AS (SELECT key_path, max(c) = 1 AS has_call, max(d) = 1 AS has_document, max(m) = 1 AS has_model_calls,
             max(s) = 1 AS has_score, sum(s)::BIGINT AS n_score_rows FROM k GROUP BY key_path)
SELECT *, CASE WHEN NOT has_call THEN 'call' WHEN NOT has_document THEN 'document'
               WHEN NOT has_model_calls THEN 'model_calls' WHEN NOT has_score THEN 'score' ELSE 'complete' END AS stage
FROM g
"""


def corpus_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which calls, documents, model calls and scores are missing a stage."""
    return ops.corpus_reconciliation(
        read_table(spark, base_dir, "speech_segments", ["file_id"]),
        _docs(spark, base_dir, ["doc_path"]),
        read_table(spark, base_dir, "model_calls", ["doc_path"]),
        read_table(spark, base_dir, "score_rows", ["doc_path"]),
    )


READ_DOCUMENTS_SQL = f"""
SELECT {_NORM.format(c='doc_path')} AS doc_path, replace(text, chr(13) || chr(10), chr(10)) AS text,
       octet_length(encode(replace(text, chr(13) || chr(10), chr(10)))) AS n_bytes
FROM transcript_docs
WHERE regexp_extract({_NORM.format(c='doc_path')}, '^(.*)/[^/]*$', 1) = 'transcripts'
  AND regexp_full_match(regexp_extract({_NORM.format(c='doc_path')}, '[^/]*$'), '.*\\.txt')
"""


def read_documents(spark: SparkSession, base_dir: str, folder: str = "transcripts", pattern: str = "*.txt") -> DataFrame:
    """Documents directly in one folder whose file name matches a pattern, normalized."""
    return ops.select_documents(_docs(spark, base_dir, ["doc_path", "text"]), folder, pattern)


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """File count, total bytes and an order-free digest of the corpus."""
    return ops.dataset_manifest(_docs(spark, base_dir, ["doc_path", "text"]))


_SCORE_COLS = ["seq", "doc_path", *DRIVERS, "stability"]

PUBLISH_SCORE_CSV_SQL = f"SELECT {', '.join(_SCORE_COLS)} FROM score_rows"


def publish_score_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score table exported as the review tool's ';'-CSV, read back and checked.

    Column headers are the Norwegian names of the rubric table.
    """
    scores = read_table(spark, base_dir, "score_rows", _SCORE_COLS)
    headers = csv_io.rubric_csv_headers(read_table(spark, base_dir, "rubric_categories", ["category", "header_no"]))
    return csv_io.publish_score_csv(spark, scores, table_path(spark, "score_csv"), headers=headers)


EXPORT_REVIEW_LOG_CSV_SQL = """
SELECT seq, doc_path AS Filnavn,
       CASE category WHEN 'stability' THEN 'Stabilitet' WHEN 'macro' THEN 'Makroforhold'
            WHEN 'supply_chain' THEN 'Forsyningskjede' WHEN 'production_quality' THEN 'Produksjonskvalitet'
            WHEN 'competence' THEN 'Kompetanse' WHEN 'demand' THEN 'Etterspørselsmønstre'
            WHEN 'pricing_power' THEN 'Prismakt' WHEN 'strategy_execution' THEN 'Strategigjennomføring' END AS Kategori,
       model_score AS Model_Score, human_score AS Human_Score, coalesce(comment, '') AS Kommentar
FROM review_log
"""


def export_review_log_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review log exported in the older ','-CSV format, read back and checked."""
    log = read_table(spark, base_dir, "review_log", ["seq", "doc_path", "category", "model_score", "human_score", "comment"])
    return csv_io.export_review_log_csv(spark, log, table_path(spark, "review_log_csv"))


LOG_SCORING_RUN_SQL = f"""
WITH m AS (SELECT string_agg(DISTINCT model_name, ',' ORDER BY model_name) AS names FROM score_rows),
a AS (SELECT count(*)::DOUBLE AS n_documents, {", ".join(f"avg({c}) AS mean_{c}" for c in ("stability", *DRIVERS))} FROM score_rows),
v AS ({" UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS value FROM a" for m in ("n_documents", *[f"mean_{c}" for c in ("stability", *DRIVERS)]))})
SELECT 'scoring' AS run_id, 'transcript-scoring' AS experiment, metric, value,
       MAP {{'model_name': coalesce((SELECT names FROM m), '')}} AS params, 'score_csv' AS artifact_path
FROM v
"""


def log_scoring_run(
    spark: SparkSession,
    base_dir: str,
    run_id: str = "scoring",
    experiment: str = "transcript-scoring",
    artifact_path: str = "score_csv",
) -> DataFrame:
    """Records a scoring run's metrics in the runs table; rerunning a run_id replaces its rows."""
    metrics = run_metrics(read_table(spark, base_dir, "score_rows", ["model_name", "stability", *DRIVERS]))
    return log_run(spark, metrics, table_path(spark, "runs"), run_id, experiment, artifact_path)


def report_from_score_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The driver ranking and the stability histogram from an exported score file.

    ``path`` names the file; without it, the score table is exported first.
    Columns are found by their headers, in any order; a missing file or
    column is an error.
    """
    if path is None:
        publish_score_csv(spark, base_dir)
        path = csv_io.current_csv(spark, table_path(spark, "score_csv"))
    return score_file_report(csv_io.read_score_csv(spark, path))


REPORT_FROM_SCORE_CSV_SQL = f"""
WITH means AS ({' UNION ALL '.join(f"SELECT {k} AS i, '{d}' AS item, avg(CAST({d} AS DOUBLE)) AS value FROM score_rows" for k, d in enumerate(DRIVERS))}),
scale AS (SELECT unnest([-2, -1, 0, 1, 2]) AS score)
SELECT 'driver' AS part, row_number() OVER (ORDER BY value NULLS LAST, i) AS position, item, value,
       CASE WHEN value < 0 THEN 'Negative' ELSE 'Positive' END AS label FROM means
UNION ALL
SELECT 'stability', score + 3, CAST(score AS VARCHAR), CAST((SELECT count(*) FROM score_rows WHERE stability = score) AS DOUBLE),
       'Kategori: ' || CASE WHEN score > 0 THEN '+' ELSE '' END || score FROM scale
"""


def write_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes every document as one UTF-8 file named by its base name.

    The files form a new version of the output folder, visible only once all
    are written and their count and bytes are checked; a base name used by
    two documents fails the job before anything is written.  Returns one
    row per document: its path, the file name and the file's size in bytes.
    """
    from callscore.sources.documents import write_documents as publish

    _, written = publish(spark, _docs(spark, base_dir, ["doc_path", "text"]), table_path(spark, "document_files"))
    return written


WRITE_DOCUMENTS_SQL = r"""
SELECT doc_path, regexp_extract(doc_path, '([^/\\]*)$', 1) AS name, octet_length(encode(text)) AS bytes
FROM transcript_docs
"""


_TEXT_WORDS_SQL = WORD_COUNT_SQL.format(col="text")
_DOC_PROBLEM_SQL = (
    r"CASE WHEN NOT regexp_matches(body, '[^\s\p{Z}\x0b\x1c-\x1f\x{85}]') THEN 'empty' "
    f"WHEN starts_with(regexp_replace(body, '^{_WS_CLASS}*', ''), 'TRANSLATION FAILED:') THEN 'failed' END"
)

TRANSLATION_COVERAGE_SQL = f"""
WITH seg AS (SELECT file_id AS call_id, transcription AS text FROM speech_segments WHERE transcription <> ''),
s AS (SELECT call_id, 'transcripts/transcript_NO_' || call_id || '.txt' AS doc_path,
             CAST(sum({_TEXT_WORDS_SQL}) AS BIGINT) AS source_words
      FROM seg GROUP BY call_id),
b AS (SELECT doc_path AS stored_path, {_NORM.format(c='doc_path')} AS k, text,
             regexp_replace(text, '^\\x{{feff}}', '') AS body FROM transcript_docs),
m AS (SELECT k, stored_path, CAST({_TEXT_WORDS_SQL} AS BIGINT) AS doc_words, {_DOC_PROBLEM_SQL} AS problem FROM b),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY doc_words DESC, stored_path DESC) AS rn FROM m)
      WHERE rn = 1),
j AS (SELECT s.call_id, s.doc_path, s.source_words, d.doc_words, d.problem, d.k IS NOT NULL AS found,
             CASE WHEN s.source_words > 0 THEN d.doc_words / s.source_words END AS word_ratio
      FROM s LEFT JOIN d ON d.k = s.doc_path)
SELECT call_id, doc_path, source_words, doc_words, word_ratio,
       CASE WHEN NOT found THEN 'no_document' WHEN problem IS NOT NULL THEN problem
            WHEN source_words = 0 THEN 'long' WHEN word_ratio < 0.5 THEN 'short' WHEN word_ratio > 2.0 THEN 'long'
            ELSE 'ok' END AS status
FROM j
"""


def translation_coverage(spark: SparkSession, base_dir: str, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Each call's translated document against its source transcript, by word count.

    A translation much shorter than its source was likely cut off by the
    model, one much longer likely carries added text; both should be redone
    before scoring, as should missing and failed translations.
    """
    segments = normalize_segments(read_table(spark, base_dir, "speech_segments", ["seg_id", "file_id", "transcription"]))
    return ops.translation_coverage(segments, _docs(spark, base_dir, ["doc_path", "text"]), low, high)
