"""Spark session setup and helpers for parallelizing small or independent workloads."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition, Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# With at least this many rows per core, Spark's default file splits provide enough parallelism.
MIN_ROWS_PER_TASK = 100_000

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# These settings only affect performance: every job returns the same rows in a default session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split join partitions skewed by a large store, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales compress to a few bytes per row, so even small files and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs share many plan fragments, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams accept arbitrarily late reports, so their state must be able to spill to disk.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``default_setting`` contexts per session and setting.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTING_LOCK = Lock()


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    The setting is reference-counted across threads and unset when the last context exits.
    """
    key = spark, name
    with _SETTING_LOCK:
        should_apply = key in _SETTING_REF_COUNTS or spark.conf.get(name, None) is None
        if should_apply:
            spark.conf.set(name, value)
            _SETTING_REF_COUNTS[key] += 1
    if not should_apply:
        yield
        return
    try:
        yield
    finally:
        with _SETTING_LOCK:
            _SETTING_REF_COUNTS[key] -= 1
            if not _SETTING_REF_COUNTS[key]:
                del _SETTING_REF_COUNTS[key]
                spark.conf.unset(name)


def create_local_dataframe(spark: SparkSession, **columns: Any) -> DataFrame:
    """Create a small DataFrame from local values via Arrow, so the planner knows its size and no job runs."""
    return spark.createDataFrame(pa.table(columns))


def repartition_across_cores(stored_df: DataFrame) -> DataFrame:
    """Repartition a small table to one partition per core to parallelize expensive per-row work."""
    n_cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return (
        stored_df.repartition(n_cores)
        if stored_df.count() < n_cores * MIN_ROWS_PER_TASK
        else stored_df
    )


def get_driver_heap_mb(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in MiB."""
    return spark._jvm.Runtime.getRuntime().maxMemory() // 2**20


def get_task_heap_mb(spark: SparkSession) -> int:
    """Return the executor heap per core in MiB, using the driver heap in local mode."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return get_driver_heap_mb(spark) // sc.defaultParallelism
    return sc._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "8")
    )


class CoreLimiter:
    """Limits the cores used by long-running tasks so they do not starve a sequence of short jobs.

    Spark does not preempt tasks. If long tasks occupy every core, each short job has to wait for one to finish.
    """

    def __init__(self) -> None:
        self._changed = Condition()
        self._reserved = self._borrowed = 0

    @contextmanager
    def reserve(self, n_cores: int) -> Iterator[None]:
        """Reserve cores for the short jobs without blocking."""
        with self._changed:
            self._reserved += n_cores
        try:
            yield
        finally:
            with self._changed:
                self._reserved -= n_cores
                self._changed.notify_all()

    @contextmanager
    def borrow(self, n_cores: int, of_cores: int) -> Iterator[None]:
        """Acquire ``n_cores``, blocking until they are free. To guarantee progress, a sole borrower never blocks."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._borrowed
                or self._reserved + self._borrowed + n_cores <= of_cores
            )
            self._borrowed += n_cores
        try:
            yield
        finally:
            with self._changed:
                self._borrowed -= n_cores
                self._changed.notify_all()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run a Spark action for each item in a thread pool and return the results in input order.

    Small writes and model fits are bound by scheduling latency, so running them concurrently improves
    cluster utilization. The threads inherit the caller's job group and are cancelled with it.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
