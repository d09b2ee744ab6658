"""Spark session helpers and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayside import filesystem

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single micro-batch can generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# SQL settings that the jobs rely on. They are applied to any session that leaves them unset.
JOB_SPARK_CONF = {
    # Duplicate keys are valid JSON: keep the last value instead of rejecting the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Raw tables are typically read once, so variant shredding costs more than it saves.
    "spark.sql.variant.writeShredding.enabled": "false",
    # The JVM won't JIT-compile larger methods, which wide projections would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("quayside")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    for key, value in JOB_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/quayside-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it recursively on exit."""
    with filesystem.new_folder(spark, get_checkpoint_dir(spark)) as folder:
        yield folder


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use this instead of :func:`checkpoint_dataframe` in loops.

    A checkpoint inherits its plan's size estimate. Each join multiplies these estimates, so after
    a dozen iterations the planner spends minutes on numbers with millions of digits.

    If ``path`` is omitted, write to a temporary directory that is deleted on application exit.
    """
    spark = rows.sparkSession
    path = (
        path
        or f"{filesystem.create_app_temp_dir(spark, get_checkpoint_dir(spark))}/rows"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently[T](
    spark: SparkSession,
    func: Callable[[T], object],
    items: Iterable[T],
    at_once: int = 8,
) -> None:
    """Call ``func`` on each item in up to ``at_once`` threads, so small jobs keep executors busy.

    Jobs inherit the caller's job group. On failure, running jobs finish, no new jobs start, and
    the exception is re-raised. ``func`` must not modify the session configuration.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = set()
        for item in items:
            # Each thread needs its own copy of the local properties because Spark mutates them.
            thread_target = inheritable_thread_target(spark)(func)
            running.add(pool.submit(copy_context().run, thread_target, item))
            if len(running) == at_once:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                for future in finished:
                    future.result()
        for future in running:
            future.result()


def maximize_write_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark spread even small shuffles across all cores, since file creation is slow."""
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )
