"""Spark session settings and the shared folder where jobs keep their tables.

Jobs that store results (transcripts, score tables, the review log, run
records, stream checkpoints) write below one shared root.  The root is the
folder the cluster names in ``spark.checkpoint.dir`` unless
``spark.callscore.storage`` points elsewhere.  Only a local session without
either setting gets a fresh folder of its own, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORAGE_CONF = "spark.callscore.storage"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "callscore",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time,
    skew-join splitting guards against one call or document holding a large
    share of the rows, and the session time zone is UTC so that dates and
    hourly windows follow UTC.  The web UI stays off.  Streaming state lives
    in RocksDB, off the JVM heap, because a long call's open session can hold
    many segments; a restarted stream keeps the store its checkpoint names.

    ``master=None`` leaves the master to ``spark-submit``.  Shuffle
    partitions: ``shuffle_partitions`` when given.  Otherwise a local
    session uses 8, and a cluster keeps the count it was configured with; a
    cluster without one starts at four per executor core (at least 2000), so
    that no reduce task outgrows its memory, and AQE merges the partitions
    that come out small.  AQE can merge partitions but never split them, so
    the start must be on the high side.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if shuffle_partitions is None and "spark.sql.shuffle.partitions" not in (extra or {}) and not sc.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        count = 8 if sc.master.startswith("local") else max(2000, 4 * sc.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", str(count))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    A local session without one gets a fresh folder; a cluster session must
    name a shared folder, since a machine-local path would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="callscore-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Root folder of the tables this library stores."""
    configured = spark.conf.get(STORAGE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark) + "/callscore"
    spark.conf.set(STORAGE_CONF, root)
    return root


def table_path(spark: SparkSession, name: str) -> str:
    """Location of one stored table below the storage root."""
    return f"{storage_root(spark)}/{name}"


def source_tag(base_dir: str) -> str:
    """Short stable tag of a source folder, so tables merged from different sources stay apart."""
    import hashlib

    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def ship_library() -> None:
    """Lets Python tasks run this library's functions without installing it on executors.

    Functions and classes of the package are pickled by value into each
    task instead of being imported there.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)


def new_run_id() -> str:
    return uuid.uuid4().hex
