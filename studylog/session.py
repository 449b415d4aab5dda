"""SparkSession setup and helpers for running concurrent jobs on one cluster."""

import math
import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# When enabled, Spark may skip a shuffle because the inputs of a union are co-partitioned,
# even though adaptive query execution (AQE) can still change the partitioning of one of them.
UNION_PARTITIONING_SETTING = "spark.sql.unionOutputPartitioning"

RECOMMENDED_SETTINGS = {
    UNION_PARTITIONING_SETTING: "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

TASK_BYTES_SETTING = "spark.studylog.inputBytesPerTask"
DEFAULT_TASK_BYTES = 32 << 20

# Integer rows expand to about eight times their Parquet size when a task sorts them.
DEFAULT_SORTING_TASK_BYTES = DEFAULT_TASK_BYTES // 8

# Spark's size estimate for a source without statistics, and the largest plausible partition size.
_UNKNOWN_BYTES = 2**63 - 1
_MAX_PARTITION_BYTES = 1 << 30

_conf_override_lock = threading.Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("studylog")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not explicitly set.

    Overrides are reference-counted, so blocks may overlap, including across threads. A key is
    unset when the last block using it exits.
    """
    with _conf_override_lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            if not _conf_override_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def set_conf_default(spark: SparkSession, key: str, value: str) -> str:
    """Set a config key for the session if unset, and return its effective value in lowercase.

    Use this for settings that Spark reads only when a returned DataFrame is eventually executed.
    """
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    return spark.conf.get(key).lower()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to twice the core count.

    Stages whose cost depends on file count rather than data size set their partition count
    explicitly, which prevents AQE from coalescing them into a few slow tasks.
    """
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        or 2 * get_core_count(spark)
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources without running a job.

    A source of unknown size is never assumed to be small. It counts as one full task input per
    partition or, if its partition count is also unknown, per task that the cluster can run.
    """
    return _estimate_input_bytes(rows, _get_task_bytes(rows.sparkSession))


def _estimate_input_bytes(rows: DataFrame, task_bytes: int) -> int:
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_source_bytes(spark, leaves.apply(i), task_bytes)
        for i in range(leaves.size())
    )


def _estimate_source_bytes(spark: SparkSession, source, task_bytes: int) -> int:
    estimate = int(str(source.computeStats().sizeInBytes()))
    if source.nodeName() == "LogicalRDD":
        # A checkpoint inherits the estimate of its plan, which joins can inflate without bound.
        n_partitions = source.rdd().getNumPartitions()
        is_plausible = estimate <= n_partitions * _MAX_PARTITION_BYTES
        return estimate if is_plausible else n_partitions * task_bytes
    if estimate < _UNKNOWN_BYTES:
        return estimate
    return max(get_core_count(spark), get_shuffle_partitions(spark)) * task_bytes


def _get_task_bytes(spark: SparkSession, default: int = DEFAULT_TASK_BYTES) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, None) or default)


def num_partitions_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return a partition count that bounds the input per task, at least `get_shuffle_partitions`."""
    return max(
        get_shuffle_partitions(spark), math.ceil(n_bytes / _get_task_bytes(spark))
    )


def num_partitions_for_shuffle(rows: DataFrame) -> int:
    """Return a shuffle partition count that scales with `estimate_input_bytes`."""
    return num_partitions_for_bytes(rows.sparkSession, estimate_input_bytes(rows))


def num_partitions_for_sort(rows: DataFrame) -> int:
    """Like `num_partitions_for_shuffle`, but sized to sort integer rows without spilling."""
    spark = rows.sparkSession
    task_bytes = _get_task_bytes(spark, DEFAULT_SORTING_TASK_BYTES)
    return max(
        get_shuffle_partitions(spark),
        math.ceil(_estimate_input_bytes(rows, task_bytes) / task_bytes),
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently for a few items, so straggler tasks overlap with the other jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module's functions to be serialized by value with the tasks that call them.

    Executors then do not need this package installed. These functions may use plain constants,
    third-party libraries, and other modules of this package that are also pickled by value.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
