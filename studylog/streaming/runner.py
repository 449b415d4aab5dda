"""Streaming sources and shared start-up logic for the streaming jobs.

Every job takes a streaming DataFrame and a root directory. The checkpoint is stored under that
root alongside the job's tables, and each write is keyed by batch ID. Restarting a job with the same
root therefore resumes it, and an interrupted batch is reprocessed idempotently.

No job sets a watermark: an export may contain reviews from years ago, and none is dropped as late.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studylog.schemas import FLAT_TABLE_SCHEMAS
from studylog.scratch import LARGE_ROW_OPTIONS, scratch_path, scratch_scope, stage
from studylog.session import get_core_count, get_shuffle_partitions, temporary_defaults
from studylog.sources.bucketed import BucketedLog
from studylog.sources.exports import list_exports
from studylog.sources.files import read_files
from studylog.sources.tables import read_table

REPLAY_BATCHES = 3

ApplyBatch = Callable[[DataFrame, int], None]

# State grows with the number of keys, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the flat table's declared schema."""
    reader = spark.readStream.schema(FLAT_TABLE_SCHEMAS[table_name])
    return reader.options(**_batch_limit_options(files_per_batch)).parquet(path)


@dataclass(frozen=True)
class LandingArea:
    """Source that recursively discovers export files, for jobs that consume ``export_files``.

    Spark's built-in file source processes each path once and skips empty, hidden and unreadable
    files. This source lists the directory on every trigger and processes each file with an unseen
    (path, modification time, size), so every failure is recorded and redelivered files are reread.
    """

    spark: SparkSession
    path: str

    def triggers(self) -> DataFrame:
        """Return a rate stream that emits one micro-batch per trigger."""
        return self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )

    def on_arrivals(self, apply_batch: ApplyBatch, root: str) -> ApplyBatch:
        """Return a batch handler that logs new files under ``root`` and then processes them."""

        def process_new_files(trigger_df: DataFrame, batch_id: int) -> None:
            spark = trigger_df.sparkSession
            schema = "file_path string, modified_at timestamp, n_bytes long"
            file_log = BucketedLog(spark, f"{root}/_arrivals", schema, ["file_path"])
            seen_files = file_log.read(before=batch_id).drop("batch")
            listing = list_exports(spark, self.path, recursive=True).fillna(
                {"n_bytes": 0}
            )
            new_files = stage(listing.join(seen_files, seen_files.columns, "left_anti"))
            if not new_files.isEmpty():
                file_log.write(batch_id, new_files)
                apply_batch(read_files(new_files, self.path), batch_id)

        return process_new_files


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches for a backfill.

    The rows are copied, without a shuffle, into enough files to split into batches.
    """
    df = read_table(spark, data_dir, table_name)
    files_per_batch = math.ceil(
        max(len(df.inputFiles()), get_core_count(spark)) / n_batches
    )
    rows_per_file = math.ceil(df.count() / (files_per_batch * n_batches))
    staging_dir = scratch_path(spark, table_name)
    write_options = LARGE_ROW_OPTIONS if "payload" in df.columns else {}
    df.write.options(maxRecordsPerFile=rows_per_file, **write_options).parquet(
        staging_dir
    )
    n_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return read_stream(spark, staging_dir, table_name, math.ceil(n_files / n_batches))


def start_batches(
    stream: DataFrame | LandingArea,
    apply_batch: ApplyBatch,
    root: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each batch, or an aggregation's updated rows.

    ``every`` is a trigger interval such as "1 minute". If it is None, the query processes all
    available data and stops.
    """
    if isinstance(stream, LandingArea):
        stream, apply_batch = stream.triggers(), stream.on_arrivals(apply_batch, root)
    spark = stream.sparkSession
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
    }
    writer = stream.writeStream.outputMode("update").foreachBatch(
        scratch_scope()(apply_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session config when it starts.
    with temporary_defaults(spark, settings):
        return writer.start(checkpointLocation=f"{root}/_checkpoint")


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
