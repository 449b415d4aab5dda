"""Decode a large export in parallel across multiple tasks.

A protobuf message is a sequence of top-level fields, and any run of complete fields is itself a
valid message. A lightweight scan, `studylog.sources.field_walk`, therefore splits a file into
*pieces* and counts the entries in each. Tasks then read and decode the pieces by byte range. Both
steps are distributed and no task loads a whole file, so exports can be of any size.
"""

from collections.abc import Sequence
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from studylog.folders import qualify_path
from studylog.functions.paths import user_id_from_path
from studylog.schemas import ENTRY_SCHEMAS, TABLES
from studylog.scratch import stage, stage_and_aggregate
from studylog.session import pickle_module_by_value, num_partitions_for_bytes
from studylog.sources.field_walk import MalformedMessageError, split_span
from studylog.sources.files import Batches, balanced, connect
from studylog.sources.wire import LIST_SIZE_COLUMNS, decode_payloads

pickle_module_by_value(__name__)

# Config key for the target piece size. Only exports larger than this are split.
PIECE_BYTES_SETTING = "spark.studylog.exportPieceBytes"
DEFAULT_PIECE_BYTES = 32 << 20

# Scanning a piece is about eight times faster than decoding it.
PIECES_PER_SPAN = 8

_PIECE_SCHEMA = (
    "file_path string, modified_at timestamp, n_bytes long, start long, length long,"
    " entries array<long>, rollover long"
)
_INDEX_SCHEMA = f"{_PIECE_SCHEMA}, entries_before array<long>, list_sizes array<long>"


def get_piece_bytes(spark: SparkSession) -> int:
    """Return the session's target piece size in bytes."""
    return int(spark.conf.get(PIECE_BYTES_SETTING, None) or DEFAULT_PIECE_BYTES)


def index_exports(listing: DataFrame, root: str, size: int) -> DataFrame:
    """Return one row per piece, splitting files at the first field boundary after ``size`` bytes.

    Each row has the piece's ``start`` and ``length``, and the per-list counts ``entries`` and
    ``entries_before``. ``list_sizes`` and ``rollover`` are file-level values. A malformed file
    yields one piece with a null ``length``; for an unreadable file, ``n_bytes`` is also null.

    The spans of a large file are scanned in parallel. If their boundaries do not align, one task
    rescans the file from the start to distinguish a misdetected field boundary from corruption.
    """
    span_bytes = size * PIECES_PER_SPAN
    needs_rescan = F.isnull("length") & F.col("is_shared")
    pieces_df, stats = stage_and_aggregate(
        _scan_spans(_spans(listing, span_bytes), root, size),
        n_doubted=F.count_if(needs_rescan),
    )
    if stats.n_doubted:
        rescan_paths_df = pieces_df.where(needs_rescan).select("file_path")
        rescanned_df = _scan_spans(
            _spans(listing.join(rescan_paths_df, "file_path", "left_semi"), None),
            root,
            size,
        )
        pieces_df = pieces_df.join(
            rescan_paths_df, "file_path", "left_anti"
        ).unionByName(rescanned_df)
    return _with_file_totals(pieces_df.drop("is_shared"))


def _spans(listing: DataFrame, span_bytes: int | None) -> DataFrame:
    """Split each file into byte ranges from ``low`` to ``high``. The last has a null ``high``."""
    n_bytes = F.zeroifnull("n_bytes")
    low = F.col("low")
    step = F.lit(span_bytes) if span_bytes else n_bytes + 1
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.greatest(n_bytes - 1, F.lit(0)), step
    )
    return listing.withColumn("low", F.explode(start_offsets)).select(
        "file_path",
        "modified_at",
        "low",
        F.when(low + step < n_bytes, low + step).alias("high"),
        F.least(step, n_bytes - low).alias("n_bytes"),
        (step < n_bytes).alias("is_shared"),
    )


def _scan_spans(spans_df: DataFrame, root: str, size: int) -> DataFrame:
    spark_schema = StructType.fromDDL(f"{_PIECE_SCHEMA}, is_shared boolean")
    uri = qualify_path(spans_df.sparkSession, root)
    arrow_schema = to_arrow_schema(spark_schema)

    def scan_partition(batches: Batches) -> Batches:
        filesystem = connect(uri)
        for span in (row for batch in batches for row in batch.to_pylist()):
            pieces = _split_file_span(
                filesystem, span["file_path"], size, span["low"], span["high"]
            )
            yield pa.RecordBatch.from_pylist(
                [span | piece for piece in pieces], arrow_schema
            )

    return balanced(spans_df).mapInArrow(scan_partition, spark_schema)


def _split_file_span(
    filesystem: fs.FileSystem, path: str, size: int, low: int, high: int | None
) -> list[dict]:
    defaults = {"start": low, "n_bytes": None}
    if filesystem.get_file_info(path).is_file:
        with suppress(
            PermissionError, MalformedMessageError
        ), filesystem.open_input_file(path) as file:
            defaults["n_bytes"] = file.size()
            return [defaults | piece for piece in split_span(file, size, low, high)]
    return [defaults]


def _with_file_totals(pieces_df: DataFrame) -> DataFrame:
    """Add entry offsets and file-level values. The windows hold only one small row per piece."""
    ordered_window = Window.partitionBy("file_path").orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry_sums = [F.sum(F.get("entries", i)) for i in range(len(TABLES))]
    return pieces_df.withColumns(
        {
            "rollover": F.zeroifnull(
                F.last("rollover", ignorenulls=True).over(file_window)
            ),
            "entries_before": F.array(
                *(F.zeroifnull(total.over(preceding_window)) for total in entry_sums)
            ),
            "list_sizes": F.array(*(total.over(file_window) for total in entry_sums)),
        }
    )


def decode_in_pieces(
    listing: DataFrame, root: str, size: int, lists: Sequence[str] = TABLES
) -> DataFrame:
    """Decode files that match the export naming pattern, with the same output as `decode_pages`.

    If any piece fails to parse, or its entry counts no longer match the index, the whole file is
    treated as corrupt and none of its entries are returned.
    """
    exports_df = listing.where(user_id_from_path().isNotNull())
    index, stats = stage_and_aggregate(
        index_exports(exports_df, root, size), n_bytes=F.sum("length")
    )
    n_partitions = num_partitions_for_bytes(listing.sparkSession, stats.n_bytes or 0)
    pieces_df = _read_pieces(index.repartition(n_partitions), root)
    pages_df = stage(decode_payloads(pieces_df, lists), large_rows=True)

    is_valid = F.array(*LIST_SIZE_COLUMNS.values()).eqNullSafe(F.col("entries"))
    corrupt_files_df = (
        pages_df.where(~is_valid)
        .select("file_path", F.lit(True).alias("is_faulty"))
        .distinct()
    )

    def with_file_metadata(df: DataFrame, pages: Column) -> DataFrame:
        metadata = {
            name: F.get("list_sizes", i)
            for i, name in enumerate(LIST_SIZE_COLUMNS.values())
        }
        metadata["next_day_at"] = F.col("rollover")
        return df.select(
            "file_path",
            "modified_at",
            user_id_from_path().alias("user_id"),
            "n_bytes",
            *(
                F.when(F.isnull("is_faulty"), value).alias(name)
                for name, value in metadata.items()
            ),
            F.inline(pages),
        )

    first_pieces_df = index.where(F.col("start") == 0).join(
        corrupt_files_df, "file_path", "left"
    )
    headers_df = with_file_metadata(first_pieces_df, F.array(_build_page(lists, None)))
    if not lists:
        return headers_df
    valid_pages_df = pages_df.join(corrupt_files_df, "file_path", "left").where(
        F.isnull("is_faulty")
    )
    pages_by_list = F.array(
        *(F.when(F.size(name) > 0, _build_page(lists, name)) for name in lists)
    )
    return headers_df.unionByName(
        with_file_metadata(valid_pages_df, F.array_compact(pages_by_list))
    )


def _build_page(lists: Sequence[str], list_name: str | None) -> Column:
    """Build a page for one list with file-level positions, or an empty header page for None."""
    first_pos = F.lit(0).cast("long")
    if list_name:
        first_pos = F.col("entries_before")[TABLES.index(list_name)] + F.col(
            "first_pos"
        )
    entries = (
        (
            F.col(name)
            if name == list_name
            else F.array().cast(ArrayType(ENTRY_SCHEMAS[name])).alias(name)
        )
        for name in lists
    )
    return F.struct(
        first_pos.alias("first_pos"), F.lit(not list_name).alias("is_head"), *entries
    )


def _read_pieces(index: DataFrame, root: str) -> DataFrame:
    uri = qualify_path(index.sparkSession, root)

    def read_payloads(batches: Batches) -> Batches:
        filesystem = connect(uri)
        for batch in batches:
            for i, piece in enumerate(
                batch.select(["file_path", "start", "length"]).to_pylist()
            ):
                payload = None
                if piece["length"] is not None:
                    with filesystem.open_input_file(piece["file_path"]) as file:
                        payload = file.read_at(piece["length"], piece["start"])
                yield batch.slice(i, 1).append_column(
                    "payload", pa.array([payload], pa.binary())
                )

    return index.mapInArrow(read_payloads, f"{_INDEX_SCHEMA}, payload binary")
