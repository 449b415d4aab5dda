"""Commit staged per-user files to their final paths.

Each write task has its own staging directory, called a *shard*. Committing the Spark job therefore
takes one rename per task. Shards are then listed and moved in parallel: on the executors if Arrow
can open the root, and otherwise by driver threads through Hadoop, as in Spark's own commit
protocol.
"""

import posixpath
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from studylog.folders import HadoopTree, qualify_path
from studylog.session import get_core_count, pickle_module_by_value
from studylog.sources.files import (
    Batches,
    arrow_can_open,
    read_chunks,
    connect,
    list_folder,
    replacing,
)

pickle_module_by_value(__name__)

SHARD_COLUMN = "share"

_HADOOP_THREADS = 32


class ArrowTree:
    """The Arrow counterpart of `studylog.folders.HadoopTree`, for use on executors."""

    def __init__(self, uri: str) -> None:
        self.store = connect(uri)

    def names(self, folder: str) -> list[str]:
        """List the names of a directory's direct children. Empty if the directory is missing."""
        file_infos = self.store.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return [info.base_name for info in file_infos]

    def move(self, source: str, target: str) -> None:
        """Move a file, overwriting any existing file at the target path."""
        self.store.create_dir(posixpath.dirname(target))
        self.store.move(source, target)


def move_partitions(
    spark: SparkSession,
    root: str,
    staging: str,
    name: str,
    *,
    already_written: bool = False,
) -> int:
    """Move the single file in each ``<staging>/share=<n>/<folder>`` to ``<folder>/<name>``.

    Both paths are relative to ``root``. A file is skipped if its target directory contains an entry
    with a different name. Returns the number of skipped files. With ``already_written``, the target
    is assumed to hold the same rows in a single file, which is renamed to ``name`` instead.
    """
    uri = qualify_path(spark, root)
    use_arrow = arrow_can_open(spark, f"{root}/{staging}")
    driver_tree = ArrowTree(uri) if use_arrow else HadoopTree(spark, root)
    shards = [
        f"{staging}/{child}"
        for child in driver_tree.names(staging)
        if child.startswith(SHARD_COLUMN)
    ]
    move_shard = partial(_move_shard, name=name, already_written=already_written)
    if not (use_arrow and shards):
        with ThreadPoolExecutor(_HADOOP_THREADS) as pool:
            return sum(pool.map(partial(move_shard, driver_tree), shards))

    def move_shards(batches: Batches) -> Batches:
        tree = ArrowTree(uri)
        task_shards = (shards[i] for batch in batches for i in batch["id"].to_pylist())
        yield pa.record_batch(
            {"n_waiting": [sum(move_shard(tree, shard) for shard in task_shards)]}
        )

    indices_df = spark.range(
        0, len(shards), numPartitions=min(len(shards), get_core_count(spark))
    )
    return sum(
        n_skipped
        for (n_skipped,) in indices_df.mapInArrow(
            move_shards, "n_waiting long"
        ).collect()
    )


def _move_shard(tree, staged: str, name: str, already_written: bool) -> int:
    n_skipped = 0
    for folder in tree.names(staged):
        for file in _filter_visible(tree.names(f"{staged}/{folder}")):
            conflicts = [child for child in tree.names(folder) if child != name]
            if not conflicts:
                tree.move(f"{staged}/{folder}/{file}", f"{folder}/{name}")
            elif already_written:
                tree.move(
                    f"{folder}/{_filter_visible(conflicts)[0]}", f"{folder}/{name}"
                )
            else:
                n_skipped += 1
    return n_skipped


def join_text_parts(spark: SparkSession, root: str, staging: str, name: str) -> None:
    """Concatenate the ``<staging>/<folder>/share=<n>`` files in shard order into ``<folder>/<name>``.

    Every part starts with the same header line, which is written only once. One task streams the
    bytes for each directory and writes its output file atomically.
    """
    uri = qualify_path(spark, root)

    def concat_parts(batches: Batches) -> Batches:
        tree = ArrowTree(uri)
        for batch in batches:
            for folder in batch["file_path"].to_pylist():
                with replacing(
                    tree.store, f"{posixpath.basename(folder)}/{name}"
                ) as sink:
                    for chunk in _concat_shards(tree, folder):
                        sink.write(chunk)
            yield batch

    folders_df = (
        list_folder(spark, root, [staging]).filter("NOT is_file").select("file_path")
    )
    folders_df.repartition(get_core_count(spark)).mapInArrow(
        concat_parts, folders_df.schema
    ).count()


def _concat_shards(tree: ArrowTree, folder: str) -> Iterator[bytes]:
    shards = sorted(
        tree.names(folder),
        key=lambda shard: int(shard.removeprefix(f"{SHARD_COLUMN}=")),
    )
    for shard in shards:
        [file] = _filter_visible(tree.names(f"{folder}/{shard}"))
        chunks = read_chunks(tree.store, f"{folder}/{shard}/{file}")
        if shard != shards[0]:
            yield next(chunks).partition(b"\n")[2]
        yield from chunks


def _filter_visible(names: list[str]) -> list[str]:
    return [name for name in names if not name.startswith(".")]
