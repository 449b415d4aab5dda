"""List, read, write and copy whole files from Spark tasks.

Spark's ``binaryFile`` source silently skips empty files and dotfiles and cannot report which file
it failed to read, but a build must account for every file. These functions use Arrow's file
systems (local, HDFS, S3, GCS, Azure) instead, and keep the listing in a DataFrame. For roots that
Arrow cannot open, listing and reading fall back to `studylog.sources.hadoop_files`.
"""

import contextlib
import posixpath
import re
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.folders import HadoopTree, qualify_path
from studylog.session import (
    pickle_module_by_value,
    get_shuffle_partitions,
    num_partitions_for_bytes,
)
from studylog.sources.hadoop_files import list_with_hadoop, read_with_hadoop
from studylog.sources.name_ranges import FileEntry, entry_of, list_range, plan_ranges

pickle_module_by_value(__name__)

# Maximum size of a Spark binary value, which is also the protobuf message size limit.
MAX_PAYLOAD_BYTES = 2**31 - 16

BATCH_ROWS = 10_000
BATCH_BYTES = 32 << 20
_OPEN_COST_BYTES = 16 << 10
_TASKS_PER_GROUP = 256
_RETRY_PAUSES = (0.2, 2.0)
_LISTING_DDL = "file_path string, is_file boolean, n_bytes long, modified_at timestamp"
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

Batches = Iterator[pa.RecordBatch]


def list_folder(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """List the files and folders directly under ``root`` or the given subfolders.

    Columns: ``file_path`` relative to the root, ``is_file``, ``n_bytes`` and ``modified_at``.
    Each folder's listing is partitioned across tasks by `studylog.sources.name_ranges`.
    """
    if not arrow_can_open(spark, root):
        return list_with_hadoop(spark, root, subfolders, recursive=False)
    uri = qualify_path(spark, root)
    max_ranges = get_shuffle_partitions(spark)
    splits = [
        (folder, names)
        for folder in subfolders
        for names in plan_ranges(connect(uri), folder, max_ranges)
    ]

    def list_splits(batches: Batches) -> Batches:
        store = connect(uri)
        for batch in batches:
            for split_id in batch["id"].to_pylist():
                yield from _to_listing_batches(list_range(store, *splits[split_id]))

    split_ids_df = spark.range(0, len(splits), numPartitions=len(splits))
    return split_ids_df.mapInArrow(list_splits, _LISTING_DDL)


def list_tree(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Like `list_folder`, but recursive. Top-level folders are distributed across tasks."""
    if not arrow_can_open(spark, root):
        return list_with_hadoop(spark, root, subfolders, recursive=True)
    uri = qualify_path(spark, root)

    def list_recursively(batches: Batches) -> Batches:
        store = connect(uri)
        for batch in batches:
            yield batch.cast(_LISTING_SCHEMA)
            for folder in (
                batch["file_path"].filter(pc.invert(batch["is_file"])).to_pylist()
            ):
                selector = fs.FileSelector(folder, allow_not_found=True, recursive=True)
                yield from _to_listing_batches(
                    map(entry_of, store.get_file_info(selector))
                )

    top_level_df = list_folder(spark, root, subfolders).repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    return top_level_df.mapInArrow(list_recursively, _LISTING_DDL)


def find_existing_paths(paths_df: DataFrame, root: str) -> list[str]:
    """Return the ``file_path`` values that exist under ``root``, without listing it."""
    spark = paths_df.sparkSession
    if not arrow_can_open(spark, root):
        tree = HadoopTree(spark, root)
        return [path for (path,) in paths_df.toLocalIterator() if tree.exists(path)]
    uri = qualify_path(spark, root)

    def filter_existing(batches: Batches) -> Batches:
        store = connect(uri)
        for batch in batches:
            file_infos = store.get_file_info(batch["file_path"].to_pylist())
            yield batch.filter(
                pa.array([info.type != fs.FileType.NotFound for info in file_infos])
            )

    repartitioned_df = paths_df.repartition(get_shuffle_partitions(spark), "file_path")
    return (
        repartitioned_df.mapInArrow(filter_existing, paths_df.schema)
        .toArrow()["file_path"]
        .to_pylist()
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the files in a materialised listing as ``file_path``, ``modified_at`` and ``payload``.

    The payload is null if the file is missing or access is denied. Other I/O errors are treated as
    transient and retried, then fail the task so that no file is silently dropped. A file larger
    than `MAX_PAYLOAD_BYTES` also fails the task, with its path in the error.
    """
    if not arrow_can_open(listing.sparkSession, root):
        return read_with_hadoop(listing, root)
    uri = qualify_path(listing.sparkSession, root)

    def read_partition(batches: Batches) -> Batches:
        store = connect(uri)
        for batch in batches:
            payloads, n_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
                payloads.append(read_or_none(store, path))
                n_bytes += len(payloads[-1] or b"")
                if n_bytes >= BATCH_BYTES or end == batch.num_rows:
                    rows = batch.slice(end - len(payloads), len(payloads))
                    yield rows.append_column("payload", pa.array(payloads, pa.binary()))
                    payloads, n_bytes = [], 0

    files_df = balanced(listing).select("file_path", "modified_at")
    return files_df.mapInArrow(
        read_partition, "file_path string, modified_at timestamp, payload binary"
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each ``payload`` to its ``file_path``; the inverse of `read_files`.

    A null payload creates an empty folder at that path, so it round-trips as unreadable.
    """
    uri = qualify_path(files_df.sparkSession, root)

    def write_partition(batches: Batches) -> Batches:
        store = connect(uri)
        for batch in batches:
            for path, payload in zip(batch["file_path"].to_pylist(), batch["payload"]):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path!r} points outside the target folder.")
                if payload.is_valid:
                    with replacing(store, path) as sink:
                        sink.write(payload.as_buffer())
                else:
                    store.create_dir(path)
            yield batch.select(["file_path"])

    files_df.select("file_path", "payload").mapInArrow(
        write_partition, "file_path string"
    ).count()


def copy_files(path_pairs_df: DataFrame, source_root: str, target_root: str) -> int:
    """Copy each ``file_path`` to its ``target_path`` byte for byte, skipping identical targets.

    A file appears under its final name only when complete. Returns the number of files copied.
    """
    spark = path_pairs_df.sparkSession
    source_uri = qualify_path(spark, source_root)
    target_uri = qualify_path(spark, target_root)

    def copy_partition(batches: Batches) -> Batches:
        source = connect(source_uri)
        target = connect(target_uri)
        for batch in batches:
            path_pairs = zip(
                batch["file_path"].to_pylist(), batch["target_path"].to_pylist()
            )
            copied_mask = [
                _copy_if_needed(source, src, target, dst) for src, dst in path_pairs
            ]
            yield batch.filter(pa.array(copied_mask, pa.bool_()))

    balanced_df = balanced(path_pairs_df).select("file_path", "target_path")
    return balanced_df.mapInArrow(copy_partition, balanced_df.schema).count()


def balanced(listing: DataFrame) -> DataFrame:
    """Repartition a listing so that each task gets roughly the same number of bytes.

    The partition count scales with the total size. Rows are hashed into groups, and a running sum
    splits each group across its tasks. A file may have one row per chunk, provided other columns
    distinguish the rows.
    """
    cost = F.coalesce("n_bytes", F.lit(0)) + _OPEN_COST_BYTES
    n_partitions = num_partitions_for_bytes(
        listing.sparkSession, listing.agg(F.sum(cost)).first()[0] or 0
    )
    n_groups = -(-n_partitions // _TASKS_PER_GROUP)
    tasks_per_group = -(-n_partitions // n_groups)
    group_id = F.pmod(F.xxhash64(*listing.columns), F.lit(n_groups))
    group_window = Window.partitionBy(group_id)
    midpoint = (
        F.sum(cost).over(group_window.orderBy("n_bytes", *listing.columns)) - cost / 2
    )
    task_id = group_id * tasks_per_group + F.floor(
        tasks_per_group * midpoint / F.sum(cost).over(group_window)
    )
    assigned_df = listing.withColumn("task", task_id.cast("int"))
    return assigned_df.repartitionById(n_groups * tasks_per_group, "task").drop("task")


def connect(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at an absolute URI, for use in a task."""
    filesystem, base_path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(base_path, filesystem)


def arrow_can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can access a folder that Spark knows to exist.

    Returns False if Arrow has no client for the scheme, or if only Hadoop has the credentials.
    """
    try:
        store = connect(qualify_path(spark, folder))
        return (
            store.base_fs.get_file_info(store.base_path).type == fs.FileType.Directory
        )
    except (OSError, pa.ArrowException):
        return False


def _to_listing_batches(entries: Iterable[FileEntry]) -> Batches:
    for batch in batched(entries, BATCH_ROWS):
        yield pa.record_batch(list(zip(*batch)), schema=_LISTING_SCHEMA)


def read_or_none(store: fs.FileSystem, path: str) -> bytes | None:
    """Read one file with retries, or return None if it is inaccessible. See `read_files`."""
    for delay in _RETRY_PAUSES:
        with contextlib.suppress(OSError):
            return _read_once(store, path)
        time.sleep(delay)
    return _read_once(store, path)


def _read_once(store: fs.FileSystem, path: str) -> bytes | None:
    try:
        with store.open_input_file(path) as file:
            if file.size() > MAX_PAYLOAD_BYTES:
                raise ValueError(
                    f"{path} has {file.size()} bytes, more than one message can have."
                )
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None
    except OSError:
        if store.get_file_info(path).is_file:
            raise
        return None


@contextlib.contextmanager
def replacing(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write via a hidden temp file, so failed or retried tasks never leave a partial target."""
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.partial")
    store.base_fs.create_dir(posixpath.join(store.base_path, folder))
    with store.open_output_stream(temp_path, compression=None) as sink:
        yield sink
    store.move(temp_path, path)


def _copy_if_needed(
    source: fs.FileSystem, src_path: str, target: fs.FileSystem, dst_path: str
) -> bool:
    """Copy a file unless the contents match. Size, timestamp and footer can all match by chance."""
    target_info = target.get_file_info(dst_path)
    if target_info.is_file and target_info.size == source.get_file_info(src_path).size:
        if all(
            a == b
            for a, b in zip(
                read_chunks(source, src_path), read_chunks(target, dst_path)
            )
        ):
            return False
    with replacing(target, dst_path) as sink:
        for chunk in read_chunks(source, src_path):
            sink.write(chunk)
    return True


def read_chunks(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield a file's contents in chunks of at most `BATCH_BYTES`."""
    with store.open_input_file(path) as file:
        for offset in range(0, file.size(), BATCH_BYTES):
            yield file.read_at(min(BATCH_BYTES, file.size() - offset), offset)
