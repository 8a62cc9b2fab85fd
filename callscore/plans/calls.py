"""Jobs per call, where one call may have several documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.functions.text import call_document_path
from callscore.operators.assemble import assemble, normalize_segments
from callscore.operators.backends import DryRunFactory
from callscore.operators.corpus import document_problem
from callscore.operators.scoring import active_templates, score_drivers, score_stability, translate_documents
from callscore.plans.modeling import SEGMENT_COLUMNS, small_arrow_batches
from callscore.rubric import CATEGORIES, DRIVERS
from callscore.session import source_tag
from callscore.sources.store import VersionedTable, replace_table
from callscore.sources.tables import read_table

_MODEL_ROWS_SQL = " UNION ALL ".join(f"SELECT call_id, '{name}' AS category, m.{name} AS model_score FROM model m" for name in CATEGORIES)

CALL_SCORECARDS_SQL = f"""
WITH paths AS (SELECT DISTINCT doc_path, call_id FROM document_calls WHERE call_id IS NOT NULL),
ids AS (SELECT DISTINCT call_id FROM paths),
model AS (SELECT call_id, {', '.join(f'arg_max_null({name}, seq) AS {name}' for name in CATEGORIES)}
          FROM paths JOIN score_rows USING (doc_path) GROUP BY 1),
scored AS ({_MODEL_ROWS_SQL}),
cards AS (SELECT call_id, unnest({list(CATEGORIES)!r}) AS category FROM ids),
human AS (SELECT call_id, category, arg_max_null(human_score, seq) AS human_score FROM paths JOIN review_log USING (doc_path) GROUP BY 1, 2)
SELECT cards.call_id, cards.category, coalesce(human_score, model_score) AS final_score,
       CASE WHEN human_score IS NOT NULL THEN 'human' WHEN model_score IS NOT NULL THEN 'model' ELSE 'none' END AS source, human_score, model_score
FROM cards LEFT JOIN human ON human.call_id = cards.call_id AND human.category = cards.category
     LEFT JOIN scored ON scored.call_id = cards.call_id AND scored.category = cards.category
"""


def call_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final scores of every call, stored: the reviewers' latest answer, else the model's current score.

    The latest row counts over all paths of a call.  Paths that were scored
    or reviewed but belong to no call are stored as ``paths_without_call``.
    """
    paths = read_table(spark, base_dir, "document_calls", ["doc_path", "call_id"]).where(F.col("call_id").isNotNull()).distinct()
    scores = read_table(spark, base_dir, "score_rows", ["seq", "doc_path", *CATEGORIES])
    log = read_table(spark, base_dir, "review_log", ["seq", "doc_path", "category", "human_score"])

    # One row per path first, so that a much-reviewed document is small before it is joined.
    reviews = log.groupBy("doc_path", "category").agg(F.max(F.struct("seq", "human_score")).alias("row"))
    rows = scores.groupBy("doc_path").agg(F.max(F.struct("seq", *CATEGORIES)).alias("row"))
    orphans = reviews.select("doc_path").union(rows.select("doc_path")).distinct().join(paths, "doc_path", "left_anti")
    replace_table(spark, f"paths_without_call-{source_tag(base_dir)}", orphans)

    human = reviews.join(paths, "doc_path").groupBy("call_id", "category").agg(F.max("row").getField("human_score").alias("human_score"))
    model = paths.join(rows, "doc_path", "left").groupBy("call_id").agg(F.max("row").alias("row"))
    card = F.explode(F.array(*[F.struct(F.lit(name).alias("category"), F.col("row")[name].alias("model_score")) for name in CATEGORIES]))
    cards = model.select("call_id", card.alias("card")).select("call_id", "card.*").join(human, ["call_id", "category"], "left")
    source = F.when(F.col("human_score").isNotNull(), "human").when(F.col("model_score").isNotNull(), "model").otherwise("none")
    return replace_table(spark, f"call_scorecards-{source_tag(base_dir)}", cards.select(
        "call_id", "category", F.coalesce("human_score", "model_score").alias("final_score"), source.alias("source"), "human_score", "model_score"))


REFRESHED = "call_id string, doc_path string, text string, modified_at timestamp"


def _refreshed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that earlier runs have replaced or added, the latest of each path."""
    stored = VersionedTable(spark, f"refreshed_documents-{source_tag(base_dir)}").read()
    return spark.createDataFrame([], REFRESHED) if stored is None else stored


def calls_to_refresh(segments: DataFrame, documents: DataFrame) -> DataFrame:
    """Calls that lack a good, current document.

    ``segments`` needs ``file_id``, ``transcription`` and ``arrived_at``;
    ``documents`` the ``call_id`` of each stored document, ``problem`` (null for
    a good one) and ``modified_at``.  Returns ``call_id``, ``reason``
    (no_document, failed, outdated), ``n_segments``, ``n_new_segments`` and
    ``last_arrived_at``.  Segments are counted per call and time of arrival
    before they meet the documents.
    """
    arrivals = segments.where("transcription != ''").groupBy(F.col("file_id").alias("call_id"), "arrived_at").agg(F.count("*").alias("n"))
    state = documents.where("call_id is not null").groupBy("call_id").agg(F.max(F.when(F.col("problem").isNull(), F.col("modified_at"))).alias("modified_at"),
                                                                           F.lit(True).alias("owned"))
    late = F.col("modified_at").isNull() | (F.col("arrived_at") > F.col("modified_at"))
    calls = arrivals.join(state, "call_id", "left").groupBy("call_id").agg(
        F.first("owned").alias("owned"), F.first("modified_at").alias("modified_at"), F.sum("n").alias("n_segments"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_new_segments"), F.max("arrived_at").alias("last_arrived_at"))
    reason = F.when(F.col("owned").isNull(), "no_document").when(F.col("modified_at").isNull(), "failed").when(F.col("n_new_segments") > 0, "outdated")
    return calls.select("call_id", reason.alias("reason"), "n_segments", "n_new_segments", "last_arrived_at").where("reason is not null")


REFRESH_CHANGED_CALLS_SQL = r"""
WITH s AS (SELECT file_id AS call_id, arrived_at FROM speech_segments WHERE transcription <> ''),
d AS (SELECT DISTINCT call_id, t.doc_path, modified_at, regexp_replace(text, '^\x{FEFF}', '') AS body
      FROM transcript_docs t JOIN document_calls c ON t.doc_path = c.doc_path WHERE call_id IS NOT NULL),
g AS (SELECT call_id, max(CASE WHEN regexp_matches(body, '[^\s\p{Z}\x0b\x1c-\x1f\x{85}]')
                          AND NOT regexp_matches(body, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]*TRANSLATION FAILED:') THEN modified_at END) AS good FROM d GROUP BY 1),
c AS (SELECT s.call_id, CASE WHEN g.call_id IS NULL THEN 'no_document' WHEN good IS NULL THEN 'failed' ELSE 'outdated' END AS reason, count(*) AS n_segments,
             count(*) FILTER (WHERE good IS NULL OR arrived_at > good) AS n_new_segments, max(arrived_at) AS last_arrived_at
      FROM s LEFT JOIN g ON s.call_id = g.call_id GROUP BY 1, 2)
SELECT * FROM c WHERE n_new_segments > 0
"""


def refresh_changed_calls(
    spark: SparkSession,
    base_dir: str,
    backends: Callable[[str], Callable[[], object]] = DryRunFactory,
    tasks: int | None = None,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Translates and scores again only the calls that lack a good, current document, and returns these calls.

    Each listed call is assembled from all its segments.  A good translation
    replaces the call's latest document, or becomes its first one, and is
    linked to the call; after a failed one everything stays as it was.  New
    documents and scores are kept beside the given tables, as
    ``refreshed_documents`` and ``refreshed_scores``, so no other document is
    touched.  Once all translations have succeeded, a second run finds
    nothing to do.
    """
    tag = source_tag(base_dir)
    before = _refreshed(spark, base_dir)
    docs = read_table(spark, base_dir, "transcript_docs", ["doc_path", "text", "modified_at"])
    links = read_table(spark, base_dir, "document_calls", ["doc_path", "call_id"]).distinct()
    owned = docs.select("doc_path", document_problem(F.col("text")).alias("problem"), "modified_at")
    owned = owned.join(before, "doc_path", "left_anti").join(links, "doc_path", "left").unionByName(
        before.select("doc_path", F.lit(None).cast("string").alias("problem"), "modified_at", "call_id"))
    segments = read_table(spark, base_dir, "speech_segments", [*SEGMENT_COLUMNS, "arrived_at"])
    work = replace_table(spark, f"calls_to_refresh-{tag}", calls_to_refresh(segments, owned))
    if work.isEmpty():
        return work

    # The document to replace: the call's latest; else a new one under the usual path, or another if that is taken.
    latest = owned.groupBy("call_id").agg(F.max_by("doc_path", F.struct("modified_at", "doc_path")).alias("own_path"))
    usual = call_document_path(F.col("call_id"))
    taken = owned.select(F.col("doc_path").alias("usual"), F.lit(True).alias("taken")).distinct()
    targets = work.select("call_id", usual.alias("usual")).join(latest, "call_id", "left").join(taken, "usual", "left")
    free = F.when(F.col("taken"), F.concat(F.lit("refreshed/"), "usual")).otherwise(F.col("usual"))
    targets = targets.select("call_id", F.coalesce("own_path", free).alias("target"))

    templates = active_templates(read_table(spark, base_dir, "prompt_templates"))
    rows = segments.join(work.select(F.col("call_id").alias("file_id")), "file_id", "left_semi").drop("arrived_at")
    transcripts = assemble(normalize_segments(rows)).withColumn("doc_path", F.col("call_id"))
    with small_arrow_batches(spark):
        answers = translate_documents(transcripts, backends("translate"), templates["translate"][1], tasks, requests_per_second)
        answers = replace_table(spark, f"refreshed_translations-{tag}", answers).where(F.col("status") == "ok")
        good = answers.where(document_problem(F.col("text")).isNull()).withColumnRenamed("doc_path", "call_id").join(targets, "call_id")
        # The time up to which segments are part of the document, so that one that arrives meanwhile isn't missed.
        new = good.join(work.select("call_id", "last_arrived_at"), "call_id").select(
            "call_id", F.col("target").alias("doc_path"), "text", F.col("last_arrived_at").alias("modified_at"))
        new = replace_table(spark, f"new_documents-{tag}", new)
        stability = score_stability(new, backends("stability"), templates["stability"][1], tasks, requests_per_second)
        stability = replace_table(spark, f"refreshed_stability-{tag}", stability)
        scores = score_drivers(stability, backends("drivers"), templates["drivers"][1], tasks, requests_per_second)
        scores = replace_table(spark, f"new_scores-{tag}", scores.select("doc_path", *DRIVERS, "stability", F.current_timestamp().alias("scored_at")))
    older = VersionedTable(spark, f"refreshed_scores-{tag}").read()
    replace_table(spark, f"refreshed_scores-{tag}", scores if older is None else older.unionByName(scores))
    # Published last: a run that stops earlier starts again with the same calls.
    replace_table(spark, f"refreshed_documents-{tag}", before.join(new, "doc_path", "left_anti").unionByName(new.select(*before.columns)))
    return work
