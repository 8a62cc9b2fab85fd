"""Jobs over the recorded model requests: replies, retries, quotas and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscore.operators import model_calls as ops
from callscore.sources.tables import read_table

# A reply's numbers in SQL: digit runs with a directly preceding '-', beyond
# 64 bits read as 0.
_NUMS_SQL = "list_transform(regexp_extract_all(coalesce({r}, ''), '-?[0-9]+'), lambda x: coalesce(TRY_CAST(x AS BIGINT), 0))"
_RATE_SQL = "(outcome = 'error' AND (lower(coalesce(error, '')) LIKE '%429%' OR lower(coalesce(error, '')) LIKE '%quota%'))"
_DEDUP_SQL = """kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_path, task, attempt ORDER BY request_id) AS rn,
         count(*) OVER (PARTITION BY doc_path, task, attempt) AS n_copies
  FROM model_calls) WHERE rn = 1)"""


def _calls(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "model_calls", columns)


EXTRACT_STABILITY_SCORES_SQL = f"""
WITH n AS (SELECT request_id, doc_path, {_NUMS_SQL.format(r='reply')} AS nums FROM model_calls WHERE task = 'stability')
SELECT request_id, doc_path, coalesce(nums[1], 0) AS score, len(nums) > 0 AS parsed,
       coalesce(nums[1], 0) BETWEEN -2 AND 2 AS in_range FROM n
"""


def extract_stability_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stability score parsed from every recorded stability reply."""
    return ops.extract_stability_scores(_calls(spark, base_dir, ["request_id", "doc_path", "task", "reply"]))


EXTRACT_DRIVER_VECTORS_SQL = f"""
WITH n AS (SELECT request_id, doc_path, {_NUMS_SQL.format(r='reply')} AS nums FROM model_calls WHERE task = 'drivers'),
v AS (SELECT request_id, doc_path, (nums || [0, 0, 0, 0, 0, 0, 0])[1:7] AS drivers, len(nums) AS n_found FROM n)
SELECT request_id, doc_path, drivers, n_found, list_bool_and(list_transform(drivers, lambda x: x BETWEEN -2 AND 2)) AS in_range FROM v
"""


def extract_driver_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven driver scores parsed from every recorded drivers reply."""
    return ops.extract_driver_vectors(_calls(spark, base_dir, ["request_id", "doc_path", "task", "reply"]))


REPLY_PARSE_QUALITY_SQL = f"""
WITH n AS (SELECT task, {_NUMS_SQL.format(r='reply')} AS nums FROM model_calls
           WHERE outcome = 'ok' AND task IN ('stability', 'drivers'))
SELECT task, count(*) AS n_replies,
       count(*) FILTER (WHERE len(nums) = 0) AS n_unparsed,
       count(*) FILTER (WHERE CASE WHEN task = 'drivers'
            THEN NOT list_bool_and(list_transform((nums || [0, 0, 0, 0, 0, 0, 0])[1:7], lambda x: x BETWEEN -2 AND 2))
            ELSE coalesce(nums[1], 0) NOT BETWEEN -2 AND 2 END) AS n_off_scale,
       count(*) FILTER (WHERE task = 'drivers' AND len(nums) < 7) AS n_short,
       count(*) FILTER (WHERE task = 'drivers' AND len(nums) > 7) AS n_long
FROM n GROUP BY task
"""


def reply_parse_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How usable the scoring replies are, per task."""
    return ops.reply_parse_quality(_calls(spark, base_dir, ["task", "outcome", "reply"]))


DEDUP_MODEL_CALLS_SQL = f"""
WITH {_DEDUP_SQL}
SELECT request_id, doc_path, task, attempt, outcome, error, reply, latency_ms, requested_at, n_copies FROM kept
"""


def dedup_model_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log with requests logged twice kept once."""
    return ops.dedup_model_calls(_calls(spark, base_dir))


RATE_LIMIT_REPORT_SQL = f"""
WITH {_DEDUP_SQL}
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, task, count(*) AS n_requests,
       count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
       count(*) FILTER (WHERE {_RATE_SQL}) AS n_rate_limited,
       count(*) FILTER (WHERE outcome = 'error' AND NOT {_RATE_SQL}) AS n_other_errors,
       count(*) FILTER (WHERE outcome = 'empty') AS n_empty,
       count(*) FILTER (WHERE outcome = 'blocked') AS n_blocked,
       avg(latency_ms) AS mean_latency_ms
FROM kept GROUP BY 1, 2
"""


def rate_limit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily request and failure counts per task."""
    return ops.rate_limit_report(_calls(spark, base_dir))


def model_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency percentiles per task and outcome."""
    return ops.model_latency_percentiles(_calls(spark, base_dir, ["task", "outcome", "latency_ms"]))


RETRY_OUTCOMES_SQL = f"""
WITH {_DEDUP_SQL},
g AS (SELECT doc_path, task, list(struct_pack(o := outcome, r := {_RATE_SQL}) ORDER BY attempt, request_id) AS tries
      FROM kept GROUP BY doc_path, task),
w AS (SELECT doc_path, task, list_reduce(
        list_prepend(struct_pack(status := NULL::VARCHAR, attempts := 0, wait := 0::BIGINT, o := NULL::VARCHAR, r := NULL::BOOLEAN),
                     list_transform(tries, lambda t: struct_pack(status := NULL::VARCHAR, attempts := 0, wait := 0::BIGINT, o := t.o, r := t.r))),
        lambda acc, x: CASE
          WHEN acc.status IS NOT NULL OR acc.attempts >= 5 THEN acc
          WHEN x.o = 'ok' THEN struct_pack(status := 'ok', attempts := acc.attempts + 1, wait := acc.wait, o := NULL, r := NULL)
          WHEN x.o = 'blocked' THEN struct_pack(status := 'blocked', attempts := acc.attempts + 1, wait := acc.wait, o := NULL, r := NULL)
          WHEN NOT x.r AND task <> 'translate' AND x.o = 'empty' THEN struct_pack(status := 'empty', attempts := acc.attempts + 1, wait := acc.wait, o := NULL, r := NULL)
          WHEN NOT x.r AND task <> 'translate' THEN struct_pack(status := 'error', attempts := acc.attempts + 1, wait := acc.wait, o := NULL, r := NULL)
          WHEN acc.attempts + 1 >= 5 THEN struct_pack(status := 'exhausted', attempts := acc.attempts + 1, wait := acc.wait, o := NULL, r := NULL)
          ELSE struct_pack(status := NULL, attempts := acc.attempts + 1,
                           wait := acc.wait + CASE WHEN x.r THEN 30 * (acc.attempts + 1) WHEN x.o = 'empty' THEN 2 ELSE 5 END,
                           o := NULL, r := NULL)
        END) AS s
      FROM g)
SELECT doc_path, task, coalesce(s.status, 'incomplete') AS status, s.attempts::BIGINT AS attempts, s.wait AS wait_seconds FROM w
"""


def retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retry policies replayed over the recorded attempts."""
    return ops.retry_outcomes(_calls(spark, base_dir, ["request_id", "doc_path", "task", "attempt", "outcome", "error"]))


SCORE_DOCUMENTS_FROM_REPLIES_SQL = f"""
WITH s AS (SELECT * FROM model_calls WHERE task IN ('stability', 'drivers')),
okr AS (SELECT doc_path, task, arg_max_null(reply, request_id) AS reply FROM s WHERE outcome = 'ok' GROUP BY 1, 2),
last AS (SELECT doc_path, task, arg_max(outcome, attempt * 1000000000000 + request_id) AS outcome FROM s GROUP BY 1, 2),
docs AS (SELECT DISTINCT doc_path FROM s),
j AS (SELECT d.doc_path,
        {_NUMS_SQL.format(r='os.reply')} AS sn,
        {_NUMS_SQL.format(r='od.reply')} AS dn,
        CASE WHEN os.doc_path IS NOT NULL THEN 'ok' ELSE ls.outcome END AS status_stability,
        CASE WHEN od.doc_path IS NOT NULL THEN 'ok' ELSE ld.outcome END AS status_drivers
      FROM docs d
      LEFT JOIN okr os ON os.doc_path = d.doc_path AND os.task = 'stability'
      LEFT JOIN okr od ON od.doc_path = d.doc_path AND od.task = 'drivers'
      LEFT JOIN last ls ON ls.doc_path = d.doc_path AND ls.task = 'stability'
      LEFT JOIN last ld ON ld.doc_path = d.doc_path AND ld.task = 'drivers'),
v AS (SELECT *, (dn || [0, 0, 0, 0, 0, 0, 0])[1:7] AS vec FROM j)
SELECT doc_path, vec[1] AS macro, vec[2] AS supply_chain, vec[3] AS production_quality, vec[4] AS competence,
       vec[5] AS demand, vec[6] AS pricing_power, vec[7] AS strategy_execution, coalesce(sn[1], 0) AS stability,
       status_stability, status_drivers, least(len(dn), 7)::BIGINT AS n_parsed
FROM v
"""


def score_documents_from_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide score table rebuilt from recorded replies, without calling the model."""
    return ops.scores_from_replies(
        _calls(spark, base_dir, ["request_id", "doc_path", "task", "attempt", "outcome", "reply"])
    )


PROMPT_VERSION_REPORT_SQL = f"""
WITH {_DEDUP_SQL},
n AS (SELECT k.task, coalesce(t.template_id, 'unknown') AS template_id, outcome = 'ok' AS ok, {_NUMS_SQL.format(r='reply')} AS nums
      FROM kept k LEFT JOIN request_templates t ON k.request_id = t.request_id),
u AS (SELECT task, template_id, ok, ok AND CASE
        WHEN task = 'stability' THEN len(nums) > 0 AND nums[1] BETWEEN -2 AND 2
        WHEN task = 'drivers' THEN len(nums) = 7 AND list_bool_and(list_transform(nums, lambda x: x BETWEEN -2 AND 2))
        ELSE true END AS usable FROM n)
SELECT task, template_id, count(*) AS n_requests, count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE usable) AS n_usable,
       CAST(count(*) FILTER (WHERE usable) AS DOUBLE) / count(*) AS usable_share FROM u GROUP BY 1, 2
"""


def prompt_version_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the replies to each prompt template can be used, to compare its versions."""
    calls = _calls(spark, base_dir, ["request_id", "doc_path", "task", "attempt", "outcome", "reply"])
    return ops.prompt_version_report(calls, read_table(spark, base_dir, "request_templates", ["request_id", "template_id"]))
