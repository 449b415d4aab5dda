"""Spark data source for a flat folder of export files, with filter pushdown.

Without a filter, the folder is partitioned into file name prefix ranges, and each task lists and
reads one range. Equality and IN filters on file name or user ID skip the listing, since each user
has only a few possible file names. Other filters on those columns are evaluated against the file
names, and the ranges are balanced over the matches. Filters on size and modification time then
prune files before they are opened.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studylog import folders
from studylog.functions.paths import (
    EXPORT_SUFFIX,
    MAX_ID_DIGITS,
    has_export_suffix,
    user_id_from_path,
)
from studylog.operators.lookups import collect_distinct_if_small, is_in_values
from studylog.session import (
    set_conf_default,
    pickle_module_by_value,
    get_shuffle_partitions,
)
from studylog.sources.files import (
    BATCH_BYTES,
    BATCH_ROWS,
    arrow_can_open,
    connect,
    list_folder,
    read_files,
    read_or_none,
)
from studylog.sources.listing_filters import get_filter_column, may_match, named_values
from studylog.sources.name_ranges import (
    FileEntry,
    NameRange,
    entry_of,
    list_range,
    supports_prefix_listing,
    plan_ranges,
)

pickle_module_by_value(__name__)

LISTING_SCHEMA = "file_path string, user_id long, modified_at timestamp, n_bytes long"
EXPORT_FILE_SCHEMA = f"{LISTING_SCHEMA}, payload binary"

_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
_USER_ID_PATTERN = f"[0-9]{{1,{MAX_ID_DIGITS}}}"

# Names that are safe to look up on any file system. A backslash may be an escaped non-UTF-8 byte.
_FILE_NAME_PATTERN = rb"[^/\\\0]{1,255}"


def scan_exports(
    spark: SparkSession,
    folder: str,
    where: Column | str | None = None,
    *,
    payloads: bool = True,
) -> DataFrame:
    """Scan the ``*.revlog`` entries directly under a folder, optionally filtered by ``where``.

    The result has `EXPORT_FILE_SCHEMA`. ``user_id`` is null for non-numeric names, and ``payload``
    is null for unreadable entries. With ``payloads=False``, no files are opened.

    Only ``where`` is pushed down. Spark reuses a Python source's most recently pushed filters for
    later queries on the same DataFrame, so pushdown of downstream filters is blocked.

    A folder that only Hadoop can open is listed in full, and ``where`` is then applied to the
    `LISTING_SCHEMA` columns to select the files to read.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    if not arrow_can_open(spark, folder):
        return _scan_listed(spark, folder, where, payloads)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists("exports")
    ):
        spark.dataSource.register(ExportSource)
    pushdown = (
        where is not None
        and set_conf_default(spark, _PUSHDOWN_SETTING, "true") == "true"
    )
    files_df = spark.read.load(
        folders.qualify_path(spark, folder),
        format=ExportSource.name(),
        schema=EXPORT_FILE_SCHEMA if payloads else LISTING_SCHEMA,
        partitions=get_shuffle_partitions(spark),
        pushdown=pushdown,
    )
    if where is None:
        return files_df
    # The nondeterministic filter is a barrier: the optimiser cannot push later filters past it.
    return files_df.where(where).where(F.spark_partition_id() >= 0)


def _scan_listed(
    spark: SparkSession, folder: str, where: Column | str | None, payloads: bool
) -> DataFrame:
    user_columns = {"user_id": user_id_from_path()}
    files_df = (
        list_folder(spark, folder).where(has_export_suffix()).withColumns(user_columns)
    )
    files_df = files_df if where is None else files_df.where(where)
    if payloads:
        n_bytes = F.length("payload").cast("long")
        files_df = read_files(files_df, folder).withColumns(
            user_columns | {"n_bytes": n_bytes}
        )
    return files_df.select(
        *StructType.fromDDL(EXPORT_FILE_SCHEMA if payloads else LISTING_SCHEMA).names
    )


def list_user_exports(folder: str, users: DataFrame) -> DataFrame:
    """List the exports of each ``user_id`` in ``users`` without opening any files.

    The result has `LISTING_SCHEMA`. A small set of users is looked up directly by file name.
    Otherwise, the full folder listing is semi-joined to ``users``.
    """
    spark = users.sparkSession
    user_ids = collect_distinct_if_small(users, "user_id")
    if user_ids is None:
        return scan_exports(spark, folder, payloads=False).join(
            users, "user_id", "left_semi"
        )
    return scan_exports(
        spark, folder, is_in_values("user_id", user_ids), payloads=False
    )


class ExportSource(datasource.DataSource):
    """The ``exports`` format. Options: ``path`` (folder URI), ``partitions`` and ``pushdown``."""

    @classmethod
    def name(cls) -> str:
        return "exports"

    def schema(self) -> str:
        return EXPORT_FILE_SCHEMA

    def reader(self, schema: StructType) -> "FolderReader":
        reader_cls = (
            UserFilteringReader
            if self.options.get("pushdown") == "true"
            else FolderReader
        )
        return reader_cls(
            self.options["path"], schema, int(self.options.get("partitions", 1))
        )


class FolderReader(datasource.DataSourceReader):
    """Full-folder reader. Each partition holds a file listing function and its argument."""

    def __init__(self, uri: str, schema: StructType, n_partitions: int) -> None:
        self._uri = uri
        self._schema = to_arrow_schema(schema)
        self._n_partitions = n_partitions

    def partitions(self) -> list[datasource.InputPartition]:
        store = connect(self._uri)
        ranges = plan_ranges(store, "", self._n_partitions, self._wants_name)
        if supports_prefix_listing(store):
            return [
                datasource.InputPartition((self._in_range, names)) for names in ranges
            ]
        entries_by_size = sorted(
            filter(self._wants, self._in_range(store, *ranges)), key=_size
        )
        return self._dealt(_passthrough_entries, entries_by_size)

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        store, (list_entries, partition_spec) = connect(self._uri), partition.value
        rows, n_bytes = [], 0
        for entry in filter(self._wants, list_entries(store, partition_spec)):
            rows.append({**entry._asdict(), "user_id": _parse_user_id(entry.file_path)})
            if "payload" in self._schema.names:
                rows[-1]["payload"] = read_or_none(store, entry.file_path)
                n_bytes += _size(entry)
            if n_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _in_range(self, store: fs.FileSystem, names: NameRange) -> Iterable[FileEntry]:
        return list_range(store, "", names, self._wants_name)

    def _wants_name(self, name: str) -> bool:
        return name.endswith(EXPORT_SUFFIX)

    def _wants(self, entry: FileEntry) -> bool:
        return self._wants_name(entry.file_path)

    def _dealt(self, list_entries, items: Sequence) -> list[datasource.InputPartition]:
        count = max(1, min(self._n_partitions, len(items)))
        return [
            datasource.InputPartition((list_entries, items[i::count]))
            for i in range(count)
        ]


class UserFilteringReader(FolderReader):
    """Folder reader that pushes down comparisons between ``user_id`` and literals.

    Spark still evaluates all other filters, but they are also checked against the listing metadata
    to skip files that cannot match.
    """

    def __init__(self, uri: str, schema: StructType, n_partitions: int) -> None:
        super().__init__(uri, schema, n_partitions)
        self._span: range | None = None
        self._named: set[int] | None = None
        self._left_to_spark: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._left_to_spark = [
            condition for condition in filters if not self._take_over(condition)
        ]
        return self._left_to_spark

    def partitions(self) -> list[datasource.InputPartition]:
        for names in map(named_values, self._filters_on("file_path")):
            if names is not None and all(
                re.fullmatch(_FILE_NAME_PATTERN, n.encode()) for n in names
            ):
                return self._dealt(
                    _lookup_files, sorted(filter(self._wants_name, names))
                )
        if self._named is None:
            return super().partitions()
        return self._dealt(
            _find_user_files,
            sorted(user_id for user_id in self._named if user_id in self._span),
        )

    def _take_over(self, condition: datasource.Filter) -> bool:
        id_range = range(10**MAX_ID_DIGITS) if self._span is None else self._span
        start = id_range.start
        stop = id_range.stop
        allowed_ids = None
        match condition:
            case datasource.EqualTo(("user_id",), int(user_id)):
                allowed_ids = {user_id}
            case datasource.In(("user_id",), user_ids):
                allowed_ids = set(user_ids) - {None}
            case datasource.GreaterThan(("user_id",), int(user_id)):
                start = max(start, user_id + 1)
            case datasource.GreaterThanOrEqual(("user_id",), int(user_id)):
                start = max(start, user_id)
            case datasource.LessThan(("user_id",), int(user_id)):
                stop = min(stop, user_id)
            case datasource.LessThanOrEqual(("user_id",), int(user_id)):
                stop = min(stop, user_id + 1)
            case datasource.IsNotNull(("user_id",)):
                pass
            case _:
                return False
        self._span = range(start, stop)
        if allowed_ids is not None:
            self._named = (
                allowed_ids if self._named is None else self._named & allowed_ids
            )
        return True

    def _filters_on(self, column: str) -> Iterator[datasource.Filter]:
        return (
            condition
            for condition in self._left_to_spark
            if get_filter_column(condition) == column
        )

    def _may_have(self, **column_values: str | int | None) -> bool:
        return all(
            may_match(condition, value)
            for column, value in column_values.items()
            for condition in self._filters_on(column)
        )

    def _wants_name(self, name: str) -> bool:
        user_id = _parse_user_id(name)
        if self._span is not None and (user_id is None or user_id not in self._span):
            return False
        return super()._wants_name(name) and self._may_have(
            file_path=name, user_id=user_id
        )

    def _wants(self, entry: FileEntry) -> bool:
        metadata = {"n_bytes": entry.n_bytes, "modified_at": entry.modified_at}
        return super()._wants(entry) and self._may_have(**metadata)


def _passthrough_entries(
    store: fs.FileSystem, entries: list[FileEntry]
) -> Iterable[FileEntry]:
    return entries


def _find_user_files(store: fs.FileSystem, users: list[int]) -> Iterator[FileEntry]:
    """Find the users' files by looking up every zero-padded form of each user ID."""
    names = (
        f"{user_id:0{width}}{EXPORT_SUFFIX}"
        for user_id in users
        for width in range(len(str(user_id)), MAX_ID_DIGITS + 1)
    )
    return _lookup_files(store, names)


def _lookup_files(store: fs.FileSystem, names: Iterable[str]) -> Iterator[FileEntry]:
    for batch in batched(names, BATCH_ROWS):
        file_infos = store.get_file_info(list(batch))
        yield from (
            entry_of(info) for info in file_infos if info.type != fs.FileType.NotFound
        )


def _parse_user_id(name: str) -> int | None:
    name_match = re.fullmatch(f"({_USER_ID_PATTERN}){re.escape(EXPORT_SUFFIX)}", name)
    return name_match and int(name_match[1])


def _size(entry: FileEntry) -> int:
    return entry.n_bytes or 0
