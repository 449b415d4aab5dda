"""Build releases whose card, note, deck and preset codes are stable across exports.

A regular build encodes each export from scratch, so deleting one card shifts all later codes and
invalidates results based on the previous release. This module looks codes up in a persistent,
append-only dictionary instead. The dictionary can reverse the pseudonymization, so it is stored
separately from the release.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.paths import is_first_delivery, is_update
from studylog.operators.dictionaries import (
    NAMESPACE_KEY,
    look_up_codes,
    find_new_entries,
)
from studylog.operators.features import derive_features
from studylog.operators.keys import (
    CARD_ID_COLUMNS,
    DECK_ID_COLUMNS,
    REVIEW_CARD_ID,
    IdColumn,
)
from studylog.operators.sequences import valid_reviews
from studylog.operators.stacking import union_all
from studylog.operators.windows import Windows
from studylog.plans.codes import build_per_export_dictionaries
from studylog.plans.publish import (
    decode_deliveries,
    merge_landing_area,
    publish_newer,
    get_rejected_files_log,
)
from studylog.schemas import USER_KEY
from studylog.scratch import scratch_path, scratch_scope
from studylog.sources.bucketed import BucketedLog
from studylog.sources.exports import RawTables, is_usable
from studylog.sources.release import Release
from studylog.sources.tables import read_export_files, create_scratch_release

_ID_COLUMNS = {
    "revlogs": (REVIEW_CARD_ID,),
    "cards": CARD_ID_COLUMNS,
    "decks": DECK_ID_COLUMNS,
}


class MissingDictionaryError(ValueError):
    """Raised when a release already has data but its ID dictionary does not exist."""


@dataclass(frozen=True)
class IdDictionary:
    """A mapping from raw IDs to codes, stored under ``root`` and bucketed by user."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._log.next_batch() > 0

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read all entries, or only the buckets of the users in ``touching``."""
        return self._log.read(touching=touching).drop("batch")

    def start(self, entries: DataFrame) -> None:
        """Atomically write the initial entries of a new dictionary."""
        self._log.write(0, entries)

    def extend(self, candidates: DataFrame) -> None:
        """Atomically append the entries that `find_new_entries` finds among the candidates."""
        self._log.write(
            self._log.next_batch(), find_new_entries(self.read(candidates), candidates)
        )

    @property
    def _log(self) -> BucketedLog:
        columns = (
            "user_id long, id_kind string, raw_id long, code long, first_path string"
        )
        return BucketedLog(self.spark, self.root, columns, USER_KEY)


@scratch_scope()
def extend_release(
    files: DataFrame, dictionary: IdDictionary, release: Release
) -> DataFrame:
    """Merge exports into a release as `merge_exports` does, but using the dictionary's codes.

    Only the new files are needed. Their IDs are persisted before any row that references them, and
    known IDs are never re-encoded, so the job is idempotent and a rerun completes an interrupted run.

    Returns:
        The rejected files and their reasons, which are also logged to `get_rejected_files_log`.
    """
    _require_dictionary(dictionary, release)
    pages, rejected = decode_deliveries(files)
    rejected = get_rejected_files_log(release).append(rejected)
    _encode_and_publish(dictionary, pages, release)
    return rejected


def extend_from_landing_area(
    area: str, dictionary: IdDictionary, release: Release
) -> DataFrame:
    """Merge new files from a landing area of any size as `extend_release` does, but in waves."""
    _require_dictionary(dictionary, release)
    return merge_landing_area(area, release, partial(_encode_and_publish, dictionary))


def _require_dictionary(dictionary: IdDictionary, release: Release) -> None:
    release.require_outside(dictionary.root)
    if release.exists() and not dictionary.exists():
        raise MissingDictionaryError(
            f"{release.root} was not coded by {dictionary.root}."
        )


def _encode_and_publish(
    dictionary: IdDictionary, pages: DataFrame, release: Release
) -> None:
    exports = pages.filter(is_usable() & F.col("is_head")).select(
        "file_path", "user_id"
    )
    dictionary.extend(build_per_export_dictionaries(pages, exports))
    publish_newer(pages, release, partial(_write_table, dictionary.read(exports)))


def _write_table(
    codes: DataFrame, raw: RawTables, release: Release, table: str, windows: Windows
) -> None:
    release.write(table, encode_table(codes, raw, table, windows))


def encode_table(
    codes: DataFrame, raw: RawTables, table: str, windows: Windows
) -> DataFrame:
    """Build a table's rows, encoding its ID columns with the dictionary's codes."""
    if table == "revlogs":
        df = windows.chain(valid_reviews(raw.reviews), derive_features)
    else:
        df = getattr(raw, table)
    return look_up_codes(df, _ID_COLUMNS[table], codes)


def count_code_usage(dictionary: IdDictionary, release: Release) -> DataFrame:
    """Return every entry with ``n_uses``, its reference count in the release (0 if unused)."""

    def unpivot_codes(df: DataFrame, columns: Sequence[IdColumn]) -> DataFrame:
        code_structs = (
            F.struct(
                F.lit(c.id_kind).alias("id_kind"), F.col(c.published_name).alias("code")
            )
            for c in columns
        )
        return df.select("user_id", F.inline(F.array(*code_structs)))

    entries = dictionary.read()
    join_keys = [*NAMESPACE_KEY, "code"]
    references = union_all(
        unpivot_codes(df, _ID_COLUMNS[t]) for t, df in release.read_tables().items()
    )
    usage_counts = entries.join(
        references.groupBy(*join_keys).count(), join_keys, "left"
    )
    return usage_counts.select(*entries.columns, F.zeroifnull("count").alias("n_uses"))


def extend_id_dictionary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first delivery, merge updates with stable codes, and return code usage counts."""
    files = read_export_files(spark, data_dir)
    release = create_scratch_release(spark)
    dictionary = IdDictionary(spark, scratch_path(spark, "dictionary"))
    extend_release(files.filter(is_first_delivery()), dictionary, release)
    extend_release(files.filter(is_update()), dictionary, release)
    return count_code_usage(dictionary, release)
