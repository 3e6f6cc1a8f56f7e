"""Session helpers: where jobs read tables and where they may write.

Jobs never pick a machine-local folder on a cluster.  Everything a job writes for
itself (prepared tables, search state, checkpoints) goes under the shared folder that
the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting (tests, a laptop run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder, spread over the cluster's task slots."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over at least the default parallelism if it has fewer partitions.

    A small table stored as one Parquet row group scans as a single partition, which
    would leave every later per-row stage on one core.  A large table already scans as
    many splits, and is returned unchanged (no shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def work_root(spark: SparkSession) -> str:
    """Shared folder for this application's own files.

    Uses the checkpoint folder of the session (``spark.checkpoint.dir``).  When it is
    unset, a local-mode session gets a new temporary folder; a cluster session fails,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster session"
            )
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed and saved in the shared folder of :func:`work_root`, its lineage cut."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stable_work_path(spark: SparkSession, name: str) -> str:
    """A path under the configured checkpoint folder that is the same for every application.

    ``SparkContext`` checkpoints go to a fresh subfolder per application.  State that a
    restarted application must find again (a long search) lies beside it, directly in the
    folder named by ``spark.checkpoint.dir`` or ``setCheckpointDir``, under a name the caller
    derives from its inputs.
    """
    return f"{work_root(spark).rsplit('/', 1)[0]}/{name}"


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under :func:`work_root`, for one output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "cellweights", master: str | None = None) -> SparkSession:
    """Session with the settings these jobs expect (AQE on, UTC, no UI).

    Checkpoint files of DataFrames that are no longer referenced are cleaned up, so long
    sessions running many jobs do not accumulate them.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
