"""Session set-up and the shared storage folder that jobs write into."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

#: Folders that the running job has written so far and will delete when its result is stored.
_INTERMEDIATE: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)

#: Frees a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app: str = "pickstar", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    The session time zone is UTC so that parsing and hour extraction never
    shift wall-clock times, and AQE is on so shuffles coalesce and skewed
    joins split at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, str(value))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, exports and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Where none is configured,
    the folder ``_pickstar`` under the SQL warehouse is used, which is as
    shared as the tables themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pickstar"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder, and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or (work_root(spark) + "/checkpoints"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work root for one run's files."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint, so a lost executor
    re-reads the files instead of recomputing the plan, but it stores the
    rows columnar and compressed, which is much cheaper than the row-wise
    serialization behind ``DataFrame.checkpoint``. Every call writes a fresh
    folder; nothing is overwritten. The shuffle files behind the write are
    freed as soon as it is done, so a job of many steps needs the disk of one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if (written := _INTERMEDIATE.get()) is not None:
        written.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def frees_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job store its result and then delete all that :func:`materialize` wrote on the way to it.

    Only folders that this very call has made are deleted. Jobs may be nested:
    the result of an inner one is an intermediate table of the outer one. Use
    it for jobs whose result is small next to what they work with.
    """
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        written: list[str] = []
        token = _INTERMEDIATE.set(written)
        try:
            result = job(*args, **kwargs)
            _INTERMEDIATE.reset(token)
            token = None
            return materialize(result, job.__name__)
        finally:
            if token is not None:
                _INTERMEDIATE.reset(token)
            spark = SparkSession.getActiveSession()
            for path in written:
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return run
