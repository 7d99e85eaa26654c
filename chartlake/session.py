"""Spark session setup, shared scratch storage and helpers for running jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
CommitBarrier = Callable[[], None]

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Versions and their documents are co-partitioned, but bucketed by only a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Each task writes to only a few partitions, so concurrent writers let it skip sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates several hundred classes, most of which are reused by the next batch or resource.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Checkpoints contain patient data, so have Spark delete them as soon as they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("chartlake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply config overrides without affecting the caller's session."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for setting in settings.items():
        session.conf.set(*setting)
    return session


@contextmanager
def activated(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the thread's active session, the only one in which Spark looks up Python data sources."""
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chartlake-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def as_scratch_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet files and read them back. Use this instead of `materialize` in loops.

    A checkpoint inherits its plan's size estimate, and each join multiplies estimates. After about twenty
    iterations the estimate has millions of digits and planning stalls. A table's estimate is its file size.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently over a small number of items so their Spark jobs share the cluster.

    Results preserve the order of `items`. The first failure is raised after all jobs have finished.
    """
    return map_with_ordered_commits(
        spark, lambda item, commit_barrier: job(item), items
    )


def run_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run a small number of independent jobs concurrently."""
    map_parallel(spark, lambda job: job(), jobs)


def map_with_ordered_commits(
    spark: SparkSession,
    job: Callable[[Item, CommitBarrier], Result],
    items: Iterable[Item],
) -> list[Result]:
    """Run jobs concurrently like `map_parallel`, but have them commit in the order of `items`.

    Each job must call its `CommitBarrier` argument before committing. The barrier blocks until all
    preceding jobs have succeeded, and raises if any of them failed.
    """
    items, futures = list(items), []

    def await_all(predecessors: list[Future]) -> None:
        for future in predecessors:
            future.result()

    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        for item in items:
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(job),
                    item,
                    partial(await_all, futures[:]),
                )
            )
    return [future.result() for future in futures]


def no_wait() -> None:
    """No-op `CommitBarrier` for a standalone job."""
