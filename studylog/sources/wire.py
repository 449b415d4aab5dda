"""Decode export payloads, each of which is one proto3 message without a length prefix.

This is the only build step that processes entries in Python. Parsing is delegated to the Protocol
Buffers runtime, using message types generated from the declarations below.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from studylog.schemas import ENTRY_SCHEMAS, long_schema
from studylog.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The export format: each list's fields and their wire types. Both the lists and their fields are
# numbered from 1 in declaration order. next_day_at follows the lists as field 4.
EXPORT_FORMAT = {
    "revlogs": {
        "id": "int64",
        "cid": "int64",
        "usn": "int32",
        "button_chosen": "uint32",
        "new_interval": "int32",
        "last_interval": "int32",
        "ease_factor": "uint32",
        "taken_millis": "uint32",
        "review_kind": "int32",
    },
    "cards": {"id": "int64", "note_id": "int64", "deck_id": "int64"},
    "decks": {"id": "int64", "parent_id": "int64", "preset_id": "int64"},
}

LIST_SIZE_COLUMNS = {"revlogs": "n_reviews", "cards": "n_cards", "decks": "n_decks"}
PAGE_ENTRIES = 50_000

# Spark has no unsigned integer types, so uint32 is widened to int64.
_NUMPY_DTYPES = {"int64": np.int64, "int32": np.int32, "uint32": np.int64}
_PAGE_HEADER = ("first_pos", *LIST_SIZE_COLUMNS.values(), "next_day_at")


def decode_payloads(
    files: DataFrame,
    list_names: Sequence[str] = tuple(ENTRY_SCHEMAS),
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Replace ``payload`` with its decoded contents, split into *pages* to bound the row size.

    A page holds up to ``page_entries`` entries from each list in ``list_names``, starting at offset
    ``first_pos``, and repeats the file's list sizes and ``next_day_at``. Every file gets a page
    with ``first_pos`` 0, in which those four columns are null if the payload is null or malformed.
    """
    passthrough_schema = files.drop("payload").schema
    array_fields = [
        StructField(name, ArrayType(ENTRY_SCHEMAS[name])) for name in list_names
    ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = _build_parser()
        for batch in batches:
            pages, n_entries = [], 0
            for row_index, payload in enumerate(batch["payload"]):
                for page in _paginate(parse(payload.as_py()), list_names, page_entries):
                    pages.append({"row": row_index, **page})
                    n_entries += sum(len(page[name]) for name in list_names)
                    if n_entries >= PAGE_ENTRIES:
                        yield _to_arrow(batch, pages, list_names)
                        pages, n_entries = [], 0
            if pages:
                yield _to_arrow(batch, pages, list_names)

    return files.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, *long_schema(*_PAGE_HEADER), *array_fields]),
    )


def _build_parser():
    """Build a parser that returns a payload's message, or None if it is null or malformed."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            descriptor_pool,
            message,
            message_factory,
        )
    except ImportError as error:
        raise ImportError(
            "Decoding exports needs the protobuf package on executors."
        ) from error

    file_proto = descriptor_pb2.FileDescriptorProto(
        name="export.proto", syntax="proto3"
    )
    export_proto = file_proto.message_type.add(name="Export")
    for list_number, (list_name, fields) in enumerate(EXPORT_FORMAT.items(), start=1):
        entry_proto = file_proto.message_type.add(name=list_name.title())
        for field_number, (name, wire_type) in enumerate(fields.items(), start=1):
            entry_proto.field.add(
                name=name, number=field_number, type=f"TYPE_{wire_type.upper()}"
            )
        export_proto.field.add(
            name=list_name,
            number=list_number,
            label="LABEL_REPEATED",
            type="TYPE_MESSAGE",
            type_name=entry_proto.name,
        )
    export_proto.field.add(name="next_day_at", number=4, type="TYPE_INT64")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    export_type = message_factory.GetMessageClass(pool.FindMessageTypeByName("Export"))

    def parse(payload: bytes | None):
        try:
            return None if payload is None else export_type.FromString(payload)
        except message.DecodeError:
            return None

    return parse


def _paginate(export, list_names: Sequence[str], page_entries: int) -> Iterator[dict]:
    if export is None:
        yield {"first_pos": 0, **dict.fromkeys(list_names, ())}
        return
    header = {
        column: len(getattr(export, name)) for name, column in LIST_SIZE_COLUMNS.items()
    }
    max_length = max([1, *(header[LIST_SIZE_COLUMNS[name]] for name in list_names)])
    for offset in range(0, max_length, page_entries):
        entries = {
            name: getattr(export, name)[offset : offset + page_entries]
            for name in list_names
        }
        yield {
            "first_pos": offset,
            **header,
            "next_day_at": export.next_day_at,
            **entries,
        }


def _to_arrow(
    input_batch: pa.RecordBatch, pages: list[dict], list_names: Sequence[str]
) -> pa.RecordBatch:
    batch = input_batch.drop_columns("payload").take([page["row"] for page in pages])
    for name in _PAGE_HEADER:
        batch = batch.append_column(
            name, pa.array([page.get(name) for page in pages], pa.int64())
        )
    for name in list_names:
        batch = batch.append_column(
            name, _build_entry_lists([page[name] for page in pages], name)
        )
    return batch


def _build_entry_lists(entry_lists: list[list], list_name: str) -> pa.ListArray:
    fields = EXPORT_FORMAT[list_name]
    offsets = np.cumsum([0, *map(len, entry_lists)], dtype=np.int32)
    values = np.fromiter(
        map(attrgetter(*fields), chain.from_iterable(entry_lists)),
        dtype=[(name, _NUMPY_DTYPES[wire_type]) for name, wire_type in fields.items()],
        count=offsets[-1],
    )
    entries = pa.StructArray.from_arrays(
        [values[name] for name in fields], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, entries)
