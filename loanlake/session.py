"""Session helpers: where jobs keep their tables, and how they cut lineage.

Jobs never create folders on a machine's local disk by themselves when they run
on a cluster.  Output tables go below a *work root*: the
``spark.loanlake.work.dir`` setting when given, else a ``loanlake`` folder
inside the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session with neither setting gets
a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.loanlake.work.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up on first use.

    Reads ``spark.checkpoint.dir`` (or a folder set on the context).  Sets a
    temporary folder only for a local-mode session that has none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="loanlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder below which jobs write their tables when no path is given."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/loanlake"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for the tables that one run of ``job`` needs for itself; it goes when the run ends."""
    path = new_run_dir(spark, job)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark removes shuffled rows from disk as soon as the query that needed them ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so that a lost executor only re-runs the last step.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def build_session(app_name: str = "loanlake", master: str | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions; Spark removes checkpoint files no
    longer referenced; the UI stays off.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
