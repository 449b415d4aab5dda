"""Materialize intermediate results in the cluster's shared checkpoint directory.

Data stored here survives executor loss, so a long job never has to be recomputed from its source.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from studylog.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Readers decode up to a row group at once, so rows that hold long arrays or whole files are written
# in small row groups, with a size check every few rows.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="studylog-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        checkpoint_dir = temp_dir.name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application exits."""
    return f"{_create_temp_folder(spark).path}/{label}"


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block on exit. Results must not depend on that data."""
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.discard()


def stage(rows: DataFrame, *, large_rows: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet, so later steps can read it with column pruning."""
    return _store(rows, scratch_path(rows.sparkSession, "stage"), large_rows=large_rows)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete the intermediate scratch data it created."""
    return IterationStore().stage_result(spark, compute)


class IterationStore:
    """Retains only the latest iteration of a loop, to keep scratch usage bounded."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage the rows, then delete the previous iteration, which must not be read again."""
        return self.stage_result(rows.sparkSession, lambda: rows)

    def stage_result(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like `stage`, but also delete any scratch data that ``compute`` creates."""
        folder = _create_temp_folder(spark)
        with scratch_scope():
            staged_df = _store(compute(), f"{folder.path}/pass")
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return staged_df


def _store(rows: DataFrame, path: str, *, large_rows: bool = False) -> DataFrame:
    rows.write.options(**(LARGE_ROW_OPTIONS if large_rows else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows and truncate their lineage. Cheaper than `stage` if all columns are read.

    Use `stage` in loops: a checkpoint retains the optimiser's size estimate, which blows up over
    repeated joins, whereas a staged table's size is known.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_and_aggregate(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, Row]:
    """Stage the rows and return the staged DataFrame with a row of aggregates computed over it."""
    staged_df = stage(rows)
    return (
        staged_df,
        staged_df.agg(*(expr.alias(name) for name, expr in aggregates.items())).first(),
    )
