"""Operators over the wide score table: one row per scoring of a document.

Columns: seq (write order), doc_path, the seven drivers and stability as
longs, model_name and scored_at.  A document scored more than once has
several rows; the review tool shows the first, the current table keeps the
latest.  Picking a row per key uses ``min``/``max`` of a struct led by
``seq``: a partial aggregate on the map side reduces each key to one row
per input partition before the shuffle, so a document with very many rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscore.functions.labels import category_label, decimal_label, polarity, signed_label
from callscore.functions.text import normalize_path, word_count
from callscore.operators.ordering import number_rows
from callscore.rubric import CATEGORIES, DRIVERS, SCALE_MAX, SCALE_MIN

SCORE_COLUMNS = ("seq", "doc_path", *DRIVERS, "stability", "model_name", "scored_at")


def _pick(scores: DataFrame, key: list[str], latest: bool, extra: dict | None = None) -> DataFrame:
    cols = [c for c in scores.columns if c not in key and c != "seq"]
    row = F.struct(F.col("seq"), *[F.col(c) for c in cols]).alias("row")
    chosen = F.max(row) if latest else F.min(row)
    aggs = [chosen.alias("row"), *[expr.alias(name) for name, expr in (extra or {}).items()]]
    grouped = scores.groupBy(*key).agg(*aggs)
    return grouped.select(*key, "row.*", *(extra or {}).keys())


def first_scores(scores: DataFrame, doc_path: str | None = None) -> DataFrame:
    """The first written row of each document (smallest seq), optionally of one path."""
    if doc_path is not None:
        scores = scores.where(F.col("doc_path") == F.lit(doc_path))
    picked = _pick(scores, ["doc_path"], latest=False)
    return picked.select(*scores.columns)


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest row of each document (largest seq) and its number of versions."""
    picked = _pick(scores, ["doc_path"], latest=True, extra={"n_versions": F.count(F.lit(1)).cast("long")})
    return picked.select("doc_path", *[c for c in scores.columns if c != "doc_path"], "n_versions")


def distinct_documents(scores: DataFrame) -> DataFrame:
    """Distinct paths in order of first appearance, with their row counts."""
    docs = scores.groupBy("doc_path").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).cast("long").alias("n_rows")
    )
    return number_rows(docs, "first_seq").select("position", "doc_path", "first_seq", "n_rows")


def widen_scores(df: DataFrame, vector: str = "drivers", drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Spreads a driver vector column into one named column per driver."""
    return df.select(*[c for c in df.columns if c != vector], *[F.col(vector)[i].alias(d) for i, d in enumerate(drivers)])


def score_long(scores: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """One row per score row and category, stability first, nulls kept."""
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).cast("long").alias("position"), F.lit(c).alias("category"), F.col(c).cast("long").alias("model_score"))
                for i, c in enumerate(categories)
            ]
        )
    )
    return scores.select("seq", "doc_path", entries.alias("e")).select(
        "seq", "doc_path", "e.position", "e.category", "e.model_score"
    )


def _first_and_latest(scores: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Per document scored at least twice, one row per category with its first and latest value.

    First and latest are the rows with the smallest and largest seq, found
    with ``min``/``max`` over a struct led by seq, which combine on the map
    side however often one document was rescored.
    """
    values = [F.col(c) for c in categories]
    first = F.min(F.struct(F.col("seq"), *values)).alias("first")
    latest = F.max(F.struct(F.col("seq"), *values)).alias("latest")
    pairs = scores.groupBy("doc_path").agg(first, latest, F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("category"),
                    F.col(f"first.{c}").alias("first_score"),
                    F.col(f"latest.{c}").alias("latest_score"),
                )
                for c in categories
            ]
        )
    )
    return pairs.select(
        "doc_path", F.col("first.seq").alias("first_seq"), F.col("latest.seq").alias("latest_seq"), entries.alias("e")
    ).select("doc_path", "e.category", "first_seq", "latest_seq", "e.first_score", "e.latest_score")


def rescoring_changes(scores: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Categories whose score differs between a document's first and latest rows."""
    return (
        _first_and_latest(scores, categories)
        .where(~F.col("first_score").eqNullSafe(F.col("latest_score")))
        .withColumn("delta", F.col("latest_score") - F.col("first_score"))
    )


def rescoring_consistency(
    scores: DataFrame,
    categories: tuple[str, ...] = CATEGORIES,
    scale: tuple[int, int] = (SCALE_MIN, SCALE_MAX),
) -> DataFrame:
    """How often the model keeps its score when a document is scored again, per category.

    Over documents with two or more score rows, the first and the latest
    value of each category are compared when both lie on the scale;
    pairs with a null or off-scale value are only counted.  Returns
    category, n_documents, n_compared, n_changed, n_up, n_down,
    n_skipped, share_unchanged (null when nothing was compared) and
    mean_abs_delta, categories in rubric order.
    """
    low, high = scale

    def on_scale(c: str):
        return F.col(c).between(low, high)

    pairs = _first_and_latest(scores, categories)
    compared = on_scale("first_score") & on_scale("latest_score")
    delta = F.col("latest_score") - F.col("first_score")
    per_category = pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(compared).alias("n_compared"),
        F.count_if(compared & (delta != 0)).alias("n_changed"),
        F.count_if(compared & (delta > 0)).alias("n_up"),
        F.count_if(compared & (delta < 0)).alias("n_down"),
        F.count_if(~F.coalesce(compared, F.lit(False))).alias("n_skipped"),
        F.avg(F.when(compared, F.abs(delta))).alias("mean_abs_delta"),
    )
    # Every category gets a row, also when no document was scored twice.
    rubric = F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("category")) for i, c in enumerate(categories)]))
    order = scores.sparkSession.range(1).select(rubric.alias("r")).select("r.pos", "r.category")
    counted = ["n_documents", "n_compared", "n_changed", "n_up", "n_down", "n_skipped"]
    return (
        order.join(per_category, "category", "left")
        .select(
            "pos",
            "category",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counted],
            "mean_abs_delta",
        )
        .withColumn(
            "share_unchanged",
            F.when(F.col("n_compared") > 0, (F.col("n_compared") - F.col("n_changed")) / F.col("n_compared")),
        )
        .orderBy("pos")
        .select("category", *counted, "share_unchanged", "mean_abs_delta")
    )


def _means(scores: DataFrame, columns: tuple[str, ...]) -> list:
    return [F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns]


def score_summary(scores: DataFrame) -> DataFrame:
    """One row: rows, distinct documents and the mean of every score column.

    Nulls are skipped; zeros and off-scale values count.  An empty table
    gives zero counts and null means.
    """
    return scores.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("doc_path").cast("long").alias("n_documents"),
        *_means(scores, ("stability", *DRIVERS)),
    )


def score_summary_by_model(scores: DataFrame, low: int = -2, high: int = 2) -> DataFrame:
    """Per model name: rows, means and the share of off-scale score values."""
    values = [F.col(c) for c in ("stability", *DRIVERS)]
    n_values = sum((v.isNotNull().cast("long") for v in values), F.lit(0))
    n_off = sum(((v.isNotNull() & ~v.between(low, high)).cast("long") for v in values), F.lit(0))
    summary = scores.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *_means(scores, ("stability", *DRIVERS)),
        F.sum(n_values).alias("n_values"),
        F.sum(n_off).alias("n_off"),
    )
    share = F.when(F.col("n_values") > 0, F.col("n_off") / F.col("n_values")).otherwise(F.lit(0.0))
    return summary.select(
        "model_name", "n_rows", *[f"mean_{c}" for c in ("stability", *DRIVERS)], share.alias("off_scale_share")
    )


def driver_means(scores: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Seven rows (reply_index, driver, mean_score) from one aggregate of the table."""
    means = scores.agg(*[F.avg(F.col(d).cast("double")).alias(d) for d in drivers])
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).cast("long").alias("reply_index"), F.lit(d).alias("driver"), F.col(d).alias("mean_score"))
                for i, d in enumerate(drivers)
            ]
        )
    )
    return means.select(entries.alias("e")).select("e.*")


def rank_drivers(means: DataFrame) -> DataFrame:
    """Weakest first; ties by reply order; a null mean ranks last.

    The input has one row per driver: the rows are gathered into one array,
    sorted inside it and numbered by position, so no window is needed.
    """
    key = F.struct(
        F.col("mean_score").isNull().alias("missing"),
        F.col("mean_score").alias("mean"),
        F.col("reply_index").alias("index"),
    )
    gathered = means.agg(F.array_sort(F.collect_list(F.struct(key.alias("k"), F.struct(*means.columns).alias("row")))).alias("a"))
    ranked = gathered.select(F.posexplode("a").alias("pos", "e"))
    return ranked.select("e.row.*", (F.col("pos") + 1).cast("long").alias("position"))


def driver_report(scores: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """position, driver, mean_score, polarity for the seven drivers."""
    ranked = rank_drivers(driver_means(scores, drivers))
    return ranked.select("position", "driver", "mean_score", polarity(F.col("mean_score")).alias("polarity"))


def driver_labels(scores: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Display labels of the driver report."""
    ranked = rank_drivers(driver_means(scores, drivers))
    mean = F.col("mean_score")
    return ranked.select(
        "driver",
        "mean_score",
        decimal_label(mean, 2).alias("mean_label"),
        signed_label(mean).alias("score_label"),
        category_label(F.col("driver")).alias("category_label"),
        polarity(mean).alias("polarity"),
        "position",
    ).drop("position")


def stability_distribution(scores: DataFrame, column: str = "stability", low: int = -2, high: int = 2) -> DataFrame:
    """Rows per score over the fixed scale, empty bins kept, off-scale left out.

    The counts of the scale's few bins are gathered into one map, so every
    bin and the total come from that single row.
    """
    counts = scores.where(F.col(column).between(low, high)).groupBy(F.col(column).alias("score")).agg(
        F.count(F.lit(1)).alias("n")
    )
    bins = counts.select(F.map_from_entries(F.collect_list(F.struct("score", "n"))).alias("m"))
    scale = F.explode(F.sequence(F.lit(low).cast("long"), F.lit(high).cast("long"))).alias("score")
    total = F.aggregate(F.map_values("m"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    per_bin = bins.select(scale, total.alias("total"), "m").select(
        "score",
        F.coalesce(F.element_at("m", F.col("score")), F.lit(0)).cast("long").alias("n_documents"),
        "total",
    )
    share = F.when(F.col("total") > 0, F.col("n_documents") / F.col("total")).otherwise(F.lit(0.0))
    return per_bin.select("score", "n_documents", share.alias("share"))


def category_distribution(
    scores: DataFrame, categories: tuple[str, ...] = CATEGORIES, low: int = SCALE_MIN, high: int = SCALE_MAX
) -> DataFrame:
    """Rows per category and score over the fixed scale, empty bins kept.

    category, score, n_rows and share (of the category's on-scale values;
    0 when it has none).  Null and off-scale values are left out.  All bins
    of all categories are counters of one global aggregate, which combines
    on the map side; the result is categories x scale rows.
    """
    levels = range(low, high + 1)
    counters = [F.count_if(F.col(c) == F.lit(k)).alias(f"{c}__{i}") for c in categories for i, k in enumerate(levels)]
    totals = scores.agg(*counters)
    cells = []
    for c in categories:
        total = sum((F.col(f"{c}__{i}") for i, _ in enumerate(levels)), F.lit(0))
        for i, k in enumerate(levels):
            n = F.col(f"{c}__{i}")
            cells.append(
                F.struct(
                    F.lit(c).alias("category"),
                    F.lit(k).cast("long").alias("score"),
                    n.cast("long").alias("n_rows"),
                    F.when(total > 0, n / total).otherwise(F.lit(0.0)).alias("share"),
                )
            )
    return totals.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def run_metrics(scores: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Metric rows of a scoring run: n_documents and mean_<column>, plus model names."""
    names = ("stability", *drivers)
    agg = scores.agg(
        F.count(F.lit(1)).cast("double").alias("n_documents"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in names],
        F.array_join(F.array_sort(F.collect_set("model_name")), ",").alias("model_names"),
    )
    entries = F.explode(
        F.array(
            *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("n_documents", *[f"mean_{c}" for c in names])]
        )
    )
    return agg.select("model_names", entries.alias("e")).select("e.metric", "e.value", "model_names")


def score_drift_weekly(scores: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """Per UTC week (starting Monday) and model: rows and the mean of every score column.

    A shift of the means between weeks of one model points at drift in the
    model or in the prompts; off-scale values count as they are.
    """
    from callscore.functions.text import utc_date

    week = F.date_trunc("week", utc_date(F.col("scored_at"))).cast("date")
    return scores.groupBy(week.alias("week"), "model_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *_means(scores, ("stability", *drivers)),
    )


def scores_by_document_length(
    scores: DataFrame, docs: DataFrame, edges: tuple[int, ...] = (1000, 5000, 20000)
) -> DataFrame:
    """Score rows grouped by the word count of the document they scored.

    Bands are '<e1', 'e1-(e2-1)', ... and 'eN+' by the document's words,
    plus 'no_document' for paths without a stored document (paths compare
    with '\\' turned into '/'; of several documents on one path the longest
    counts).  Per band: band_order, n_rows, n_documents, mean_words and the
    mean of stability and each driver (non-null values, off-scale
    included).  Words are counted per document before the join, so no text
    is shuffled.
    """
    if list(edges) != sorted(set(edges)) or not edges or edges[0] <= 0:
        raise ValueError("edges must be increasing positive word counts")
    lengths = docs.select(normalize_path(F.col("doc_path")).alias("key"), word_count(F.col("text")).alias("words"))
    lengths = lengths.groupBy("key").agg(F.max("words").alias("words"))
    keyed = scores.withColumn("key", normalize_path(F.col("doc_path")))
    joined = keyed.join(lengths, "key", "left")
    words = F.col("words")
    labels = [f"<{edges[0]}"] + [f"{lo}-{hi - 1}" for lo, hi in zip(edges, edges[1:])] + [f"{edges[-1]}+"]
    band_order = F.when(words.isNull(), F.lit(len(labels)))
    for i, edge in enumerate(edges):
        band_order = band_order.when(words < F.lit(edge), F.lit(i))
    band_order = band_order.otherwise(F.lit(len(edges)))
    band = F.element_at(F.array(*[F.lit(x) for x in (*labels, "no_document")]), band_order + 1)
    return (
        joined.groupBy(band_order.cast("long").alias("band_order"), band.alias("band"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.count_distinct("doc_path").cast("long").alias("n_documents"),
            F.avg(words.cast("double")).alias("mean_words"),
            *_means(joined, CATEGORIES),
        )
        .select("band", "band_order", "n_rows", "n_documents", "mean_words", *[f"mean_{c}" for c in CATEGORIES])
    )


def driver_stability_correlation(
    scores: DataFrame, drivers: tuple[str, ...] = DRIVERS, low: int = SCALE_MIN, high: int = SCALE_MAX
) -> DataFrame:
    """Pearson correlation of each driver with stability over the documents' current scores.

    Each document counts once, with its latest score row; a pair counts
    when both values lie on the scale.  Per driver, in reply order: driver,
    n_documents and correlation, null when fewer than two pairs or either
    side does not vary.  The correlation comes from exact integer sums of
    one global aggregate, so it does not depend on how rows are split.
    """
    current = current_scores(scores.select("seq", "doc_path", "stability", *drivers))
    y = F.col("stability")
    sums = []
    for d in drivers:
        x = F.col(d)
        ok = x.between(low, high) & y.between(low, high)
        sums += [
            F.count_if(ok).alias(f"{d}__n"),
            F.sum(F.when(ok, x)).alias(f"{d}__x"),
            F.sum(F.when(ok, y)).alias(f"{d}__y"),
            F.sum(F.when(ok, x * x)).alias(f"{d}__xx"),
            F.sum(F.when(ok, y * y)).alias(f"{d}__yy"),
            F.sum(F.when(ok, x * y)).alias(f"{d}__xy"),
        ]
    totals = current.agg(*sums)
    rows = []
    for i, d in enumerate(drivers):
        n, sx, sy = (F.col(f"{d}__{k}").cast("double") for k in ("n", "x", "y"))
        sxx, syy, sxy = (F.col(f"{d}__{k}").cast("double") for k in ("xx", "yy", "xy"))
        var_x = n * sxx - sx * sx
        var_y = n * syy - sy * sy
        corr = F.when((n >= 2) & (var_x > 0) & (var_y > 0), (n * sxy - sx * sy) / F.sqrt(var_x * var_y))
        rows.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(d).alias("driver"),
                F.col(f"{d}__n").cast("long").alias("n_documents"),
                corr.alias("correlation"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.driver", "r.n_documents", "r.correlation")


def stale_scores(scores: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored documents whose text changed after the latest score of their path.

    Such a score rates text that no longer exists, so the document needs
    scoring again.  Paths compare with '\\' turned into '/'.  Per stale
    document: doc_path as stored, modified_at, last_scored_at (latest
    non-null scored_at of its score rows), n_score_rows and stale_hours
    (hours from that score to the change).  Documents never scored are not
    stale here; they are in the unscored list.  Score rows shrink to one row
    per path map-side before the shuffle, and no text is read.
    """
    scored = scores.groupBy(normalize_path(F.col("doc_path")).alias("key")).agg(
        F.max("scored_at").alias("last_scored_at"), F.count(F.lit(1)).cast("long").alias("n_score_rows")
    )
    stored = docs.select("doc_path", "modified_at", normalize_path(F.col("doc_path")).alias("key"))
    hours = (F.unix_micros(F.col("modified_at")) - F.unix_micros(F.col("last_scored_at"))) / F.lit(3_600_000_000.0)
    return (
        stored.join(scored, "key")
        .where(F.col("modified_at") > F.col("last_scored_at"))
        .select("doc_path", "modified_at", "last_scored_at", "n_score_rows", hours.alias("stale_hours"))
    )


def score_file_report(scores: DataFrame, drivers: tuple[str, ...] = DRIVERS) -> DataFrame:
    """The driver ranking and the stability histogram as one table: ``part``, ``position``, ``item``, ``value``, ``label``."""
    ranked = driver_report(scores, drivers).select(
        F.lit("driver").alias("part"), "position", F.col("driver").alias("item"), F.col("mean_score").alias("value"), F.col("polarity").alias("label"))
    score = F.col("score")
    bins = stability_distribution(scores).select(
        F.lit("stability").alias("part"), (score - SCALE_MIN + 1).alias("position"), score.cast("string").alias("item"),
        F.col("n_documents").cast("double").alias("value"), category_label(signed_label(score)).alias("label"))
    return ranked.unionByName(bins)
