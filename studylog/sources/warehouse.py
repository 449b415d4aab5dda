"""A warehouse: the three published tables in a few large files, co-bucketed by user.

Bucket n holds the same users in every table, so per-user joins, windows and aggregations need no
shuffle. Each load is written to its own directory::

    <location>/loads/<load>/<table>/*.parquet
    <location>/loads/<load>/sources/*.parquet
    <location>/current.json

A load becomes visible only once ``current.json`` points to it. Earlier loads are retained for
in-flight queries and may be expired afterwards, since no load references another's files.
``sources`` lists a load's input files, so that the next load can detect which users have changed.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog import folders
from studylog.functions.arithmetic import truncating_divide
from studylog.operators.stacking import create_empty_df, create_small_df
from studylog.schemas import PUBLISHED_COLUMNS, REVLOG_COLUMNS, TABLES, long_schema
from studylog.session import (
    UNION_PARTITIONING_SETTING,
    set_conf_default,
    run_concurrently,
)
from studylog.sources.files import arrow_can_open, copy_files
from studylog.sources.named_tables import (
    create_database,
    drop_external_table,
    qualified_table_name,
    register_external_table,
)

BUCKET_ROWS_SETTING = "spark.studylog.warehouseBucketRows"
DEFAULT_BUCKET_ROWS = 16_000_000

# Approximate number of rows sorted per write task. The default uses about 100 MB of task memory.
TASK_ROWS_SETTING = "spark.studylog.warehouseTaskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Bucket counts are powers of two in this range. Spark allows 100,000 by default.
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16

SCHEMAS = {
    "revlogs": long_schema("user_id", "review_th", *REVLOG_COLUMNS),
    "cards": long_schema("user_id", *PUBLISHED_COLUMNS["cards"]),
    "decks": long_schema("user_id", *PUBLISHED_COLUMNS["decks"]),
}

# Within a user, each table is sorted by its join key.
_SORT_KEYS = {"revlogs": "card_id", "cards": "card_id", "decks": "deck_id"}

# The column in each table that numbers a user's rows sequentially.
_SEQUENCE_COLUMNS = {"revlogs": "review_th", "cards": "card_id", "decks": "deck_id"}

# Unless this is disabled, Spark shuffles joins that have keys in addition to the bucket column.
_COPARTITION_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

# Matches Spark's file names for bucketed tables and captures the bucket id.
_BUCKET_FILE_PATTERN = re.compile(r"part-.*_(\d+)\.c.*\.parquet")

_COPIED_FILES_SCHEMA = StructType().add("file_path", "string").add("n_bytes", "long")


class IncompleteLoadError(RuntimeError):
    """Raised when a loaded table's row count does not match its source."""


@dataclass(frozen=True)
class LoadMetadata:
    """A load's directory name, bucket count and row count per table."""

    name: str
    n_buckets: int
    n_rows: dict[str, int]


class TableChange(NamedTuple):
    """The ``user_id`` values whose rows are deleted from a table, and their replacement rows.

    The replacement rows are counted unless ``n_rows`` provides the source row count.
    """

    users: DataFrame
    rows: DataFrame
    n_rows: int | None = None


class _TableLoadPlan(NamedTuple):
    """A table's expected row count, rows to write, and existing files to copy, with sizes."""

    n_rows: int
    rows: DataFrame
    kept_files: Sequence[tuple[str, int]] = ()


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``location``, registered in the catalog as ``<database>.<table>``."""

    spark: SparkSession
    location: str
    database: str = "studylog"

    def table(self, table: str) -> DataFrame:
        """Read a table from the catalog. A new session must call `attach` first."""
        return self.spark.table(qualified_table_name(self.database, table))

    def current(self) -> LoadMetadata:
        """Return the metadata of the load currently visible to readers."""
        if not folders.exists(self.spark, self._pointer):
            raise FileNotFoundError(f"Nothing has been loaded into {self.location}.")
        return LoadMetadata(**json.loads(folders.read_text(self.spark, self._pointer)))

    def sources(self) -> DataFrame | None:
        """Return the source file listing stored with the current load, if any."""
        if not folders.exists(self.spark, self._pointer):
            return None
        path = self._path(self.current(), "sources")
        return (
            self.spark.read.parquet(path) if folders.exists(self.spark, path) else None
        )

    def attach(self) -> LoadMetadata:
        """Register the current load's tables and configure this session for bucketed joins."""
        load = self.current()
        create_database(self.spark, self.database, self.location)
        for table in TABLES:
            layout = (
                f"CLUSTERED BY (user_id) SORTED BY (user_id, {_SORT_KEYS[table]})"
                f" INTO {load.n_buckets} BUCKETS"
            )
            name = qualified_table_name(self.database, table)
            register_external_table(
                self.spark, name, SCHEMAS[table], self._path(load, table), layout
            )
        for setting in (_COPARTITION_SETTING, UNION_PARTITIONING_SETTING):
            set_conf_default(self.spark, setting, "false")
        return load

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        sources: DataFrame | None = None,
        n_rows: Mapping[str, int] | None = None,
    ) -> LoadMetadata:
        """Write the three tables as a new load, and make it current if the row counts match.

        The input tables are counted unless ``n_rows`` provides each source's row count.
        """

        def plan_table_load(table: str) -> _TableLoadPlan:
            return _TableLoadPlan(
                n_rows[table] if n_rows else tables[table].count(), tables[table]
            )

        plans = run_concurrently(self.spark, plan_table_load, TABLES)
        return self._publish(plans, self._buckets_for(plans), sources)

    def update(
        self, changes: Mapping[str, TableChange], sources: DataFrame | None = None
    ) -> LoadMetadata:
        """Like `replace`, but build the new load by applying a change to each current table.

        Only buckets containing changed users are decoded, shuffled and sorted; all other bucket
        files are copied byte for byte. Falls back to a full rewrite if the tables need more
        buckets, or if Arrow cannot open the warehouse location.
        """
        previous_load = self.current()
        plans = run_concurrently(
            self.spark, lambda t: self._changed(previous_load, t, changes[t]), TABLES
        )
        n_buckets = max(previous_load.n_buckets, self._buckets_for(plans))
        if n_buckets > previous_load.n_buckets or not arrow_can_open(
            self.spark, self.location
        ):
            plans = [
                _TableLoadPlan(
                    n_rows,
                    rows.unionByName(
                        self._read_files(previous_load, table, unchanged_files)
                    ),
                )
                for table, (n_rows, rows, unchanged_files) in zip(TABLES, plans)
            ]
        return self._publish(plans, n_buckets, sources, previous_load)

    def _changed(
        self, previous_load: LoadMetadata, table: str, change: TableChange
    ) -> _TableLoadPlan:
        buckets = change.users.select(_bucket(previous_load.n_buckets)).distinct()
        affected_buckets = {bucket for (bucket,) in buckets.collect()}
        affected_files = []
        unchanged_files = []
        table_tree = folders.HadoopTree(self.spark, self._path(previous_load, table))
        for name, _, n_bytes, _ in table_tree.entries(""):
            if match := _BUCKET_FILE_PATTERN.fullmatch(name):
                (
                    affected_files
                    if int(match[1]) in affected_buckets
                    else unchanged_files
                ).append((name, n_bytes))
        existing_df = self._read_files(previous_load, table, affected_files)
        n_deleted = existing_df.join(change.users, "user_id", "left_semi").count()
        retained_df = existing_df.join(change.users, "user_id", "left_anti")
        rows = retained_df.unionByName(change.rows.select(*SCHEMAS[table].names))
        n_inserted = change.rows.count() if change.n_rows is None else change.n_rows
        return _TableLoadPlan(
            previous_load.n_rows[table] - n_deleted + n_inserted, rows, unchanged_files
        )

    def _read_files(
        self, load: LoadMetadata, table: str, files: Sequence[tuple[str, int]]
    ) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, SCHEMAS[table])
        table_dir = self._path(load, table)
        reader = self.spark.read.schema(SCHEMAS[table])
        return reader.parquet(*(f"{table_dir}/{name}" for name, _ in files))

    def _buckets_for(self, plans: Sequence[_TableLoadPlan]) -> int:
        max_rows = max(plan.n_rows for plan in plans)
        required_buckets = max(MIN_BUCKETS, -(-max_rows // self._bucket_rows))
        return min(MAX_BUCKETS, 1 << (required_buckets - 1).bit_length())

    def _publish(
        self,
        plans: Sequence[_TableLoadPlan],
        n_buckets: int,
        sources: DataFrame | None,
        previous_load: LoadMetadata | None = None,
    ) -> LoadMetadata:
        plans_by_table = dict(zip(TABLES, plans))
        load = LoadMetadata(
            uuid.uuid4().hex, n_buckets, {t: plans_by_table[t].n_rows for t in TABLES}
        )

        def write_and_validate(table: str) -> None:
            (n_rows, rows, unchanged_files), path = plans_by_table[table], self._path(
                load, table
            )
            self._write_buckets(load, table, rows)
            if unchanged_files:
                files = create_small_df(
                    self.spark, _COPIED_FILES_SCHEMA, unchanged_files
                )
                copy_manifest = files.withColumn("target_path", F.col("file_path"))
                copy_files(copy_manifest, self._path(previous_load, table), path)
            n_loaded = self.spark.read.schema(SCHEMAS[table]).parquet(path).count()
            if n_loaded != n_rows:
                raise IncompleteLoadError(f"{table} has {n_loaded} rows, not {n_rows}.")

        create_database(self.spark, self.database, self.location)
        run_concurrently(self.spark, write_and_validate, TABLES)
        if sources is not None:
            sources.write.parquet(self._path(load, "sources"))
        folders.write_text(self.spark, self._pointer, json.dumps(asdict(load)))
        return self.attach()

    def _write_buckets(self, load: LoadMetadata, table: str, rows: DataFrame) -> None:
        # Spark only writes bucketed tables through the catalog, so use a temporary table name.
        temp_table = qualified_table_name(self.database, f"{table}_{load.name}")
        try:
            (
                self._dealt_to_writers(load, table, rows.select(*SCHEMAS[table].names))
                .write.bucketBy(load.n_buckets, "user_id")
                .sortBy("user_id", _SORT_KEYS[table])
                .saveAsTable(temp_table, "parquet", path=self._path(load, table))
            )
        finally:
            drop_external_table(self.spark, temp_table)

    def _dealt_to_writers(
        self, load: LoadMetadata, table: str, rows: DataFrame
    ) -> DataFrame:
        """Repartition each bucket's users across write tasks.

        A user too large for one task overflows into the following tasks, so a bucket's file count
        depends on its row count rather than on its number of users.
        """
        tasks_per_bucket = max(
            1, -(-load.n_rows[table] // (load.n_buckets * self._task_rows))
        )
        n_tasks = load.n_buckets * tasks_per_bucket
        shard = F.pmod(F.xxhash64("user_id"), F.lit(tasks_per_bucket))
        overflow_offset = (
            truncating_divide(F.col(_SEQUENCE_COLUMNS[table]), self._task_rows)
            % n_tasks
        )
        partition_id = F.pmod(
            _bucket(load.n_buckets) * tasks_per_bucket + shard + overflow_offset,
            F.lit(n_tasks),
        )
        return rows.repartitionById(n_tasks, partition_id.cast("int"))

    def _path(self, load: LoadMetadata, table: str) -> str:
        table_dir = f"{self.location.rstrip('/')}/loads/{load.name}/{table}"
        return "/".join(folders.split(self.spark, table_dir))

    @property
    def _pointer(self) -> str:
        return f"{self.location.rstrip('/')}/current.json"

    @property
    def _bucket_rows(self) -> int:
        return int(
            self.spark.conf.get(BUCKET_ROWS_SETTING, None) or DEFAULT_BUCKET_ROWS
        )

    @property
    def _task_rows(self) -> int:
        configured_rows = int(
            self.spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS
        )
        return min(configured_rows, self._bucket_rows)


def _bucket(n_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a row's ``user_id``."""
    return F.pmod(F.hash(F.col("user_id").cast("long")), F.lit(n_buckets))
