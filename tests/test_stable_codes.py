"""Tests for the append-only ID dictionary against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from studylog.functions.paths import is_first_delivery, is_update
from studylog.plans.adoption import AdoptionError, adopt_release, adopt_release_query
from studylog.plans.publish import merge_exports, get_rejected_files_log
from studylog.plans.stable_codes import (
    IdDictionary,
    MissingDictionaryError,
    count_code_usage,
    extend_id_dictionary_query,
    extend_release,
)
from studylog.schemas import FLAT_TABLE_SCHEMAS
from studylog.sources.tables import read_export_files
from tests.support import brute_force
from tests.support.comparison import assert_same_rows
from tests.support.storage import data_files
from tests.support.wire import Card, DeckWithPreset, Export, encode

ID_KIND_BY_COLUMN = {
    "card_id": "card",
    "note_id": "note",
    "deck_id": "deck",
    "parent_id": "deck",
    "preset_id": "preset",
}


def by_path(files):
    return sorted(files, key=lambda file: file.path.encode())


def newest_origins_first(files):
    source_paths = {path for path, _ in brute_force.partitions(files).values()}
    source_files = [file for file in files if file.path in source_paths]
    return [
        *{file.user_id: file for file in source_files}.values(),
        *by_path(source_files),
    ]


def expected(data_dir, order_files=by_path):
    """Return the expected dictionary entries, with usage counts, and the expected release rows."""
    files = [file for file in brute_force.get_deliveries(data_dir) if file.is_usable]
    raw_ids_by_path = {
        file.path: brute_force.get_ids_in_code_order(file.export) for file in files
    }
    codes_by_scope = defaultdict(dict)
    usage_counts = Counter()
    release_rows = []
    for file in order_files(files):
        for kind, raw_ids in raw_ids_by_path[file.path].items():
            codes = codes_by_scope[file.user_id, kind]
            for raw_id in raw_ids:
                codes.setdefault(raw_id, (len(codes), file.path))
    for (table, user_id), (path, rows) in brute_force.partitions(files).items():
        for row in rows:
            for column in row.keys() & ID_KIND_BY_COLUMN:
                raw_id = raw_ids_by_path[path][ID_KIND_BY_COLUMN[column]][row[column]]
                row[column] = codes_by_scope[user_id, ID_KIND_BY_COLUMN[column]][
                    raw_id
                ][0]
                usage_counts[user_id, ID_KIND_BY_COLUMN[column], raw_id] += 1
            release_rows.append(
                (table, user_id, *map(row.get, brute_force.STACKED_COLUMNS))
            )
    entries = [
        (*scope, raw_id, *entry, usage_counts[*scope, raw_id])
        for scope, codes in codes_by_scope.items()
        for raw_id, entry in codes.items()
    ]
    return entries, release_rows


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_dictionary_query_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(extend_id_dictionary_query(spark, data_dir), expected(data_dir)[0])


def test_codes_are_stable_and_reprocessing_is_idempotent(
    spark, odd_dir, new_release, tmp_path
):
    files = read_export_files(spark, odd_dir)
    release = new_release()
    dictionary = IdDictionary(spark, str(tmp_path / "private"))
    extend_release(files.filter(is_first_delivery()), dictionary, release)
    initial_entries = set(dictionary.read().collect())
    extend_release(files.filter(is_update()), dictionary, release)
    rejected = brute_force.get_rejections(
        brute_force.get_deliveries(odd_dir), reject_duplicates=False
    )
    assert_same_rows(get_rejected_files_log(release).read().drop("batch"), rejected)

    files_before = data_files(release.root)
    extend_release(files, dictionary, release)
    expected_entries, expected_rows = expected(odd_dir)
    assert initial_entries < set(dictionary.read().collect())
    assert_same_rows(count_code_usage(dictionary, release), expected_entries)
    assert_same_rows(release.read_stacked(), expected_rows)
    assert data_files(release.root) == files_before

    with pytest.raises(MissingDictionaryError):
        extend_release(files, IdDictionary(spark, str(tmp_path / "mistyped")), release)
    with pytest.raises(ValueError, match="outside the release"):
        extend_release(files, IdDictionary(spark, f"{release.root}/_codes"), release)


def test_single_run_with_hot_users_assigns_same_codes(
    spark, odd_dir, new_release, tmp_path, small_hot_groups
):
    dictionary = IdDictionary(spark, str(tmp_path / "private"))
    release = new_release()
    extend_release(read_export_files(spark, odd_dir), dictionary, release)
    assert_same_rows(count_code_usage(dictionary, release), expected(odd_dir)[0])


def test_adoption_matches_brute_force(spark, data_dir):
    expected_entries, _ = expected(data_dir, newest_origins_first)
    assert_same_rows(adopt_release_query(spark, data_dir), expected_entries)


class UnwritableDictionary(IdDictionary):
    def start(self, entries):
        raise OSError("A made-up failure, after the partitions were recoded.")


def test_interrupted_adoption_completes_on_rerun(spark, odd_dir, new_release, tmp_path):
    files = read_export_files(spark, odd_dir)
    release = new_release()
    root = str(tmp_path / "ids")
    merge_exports(files, release)
    with pytest.raises(OSError, match="made-up"):
        adopt_release(files, UnwritableDictionary(spark, root), release)
    assert adopt_release(files, IdDictionary(spark, root), release).isEmpty()
    expected_entries, expected_rows = expected(odd_dir, newest_origins_first)
    assert_same_rows(
        count_code_usage(IdDictionary(spark, root), release), expected_entries
    )
    assert_same_rows(release.read_stacked(), expected_rows)


def test_adopted_release_preserves_codes_across_later_exports(
    spark, new_release, tmp_path
):
    # Synthetic exports. The second has no decks, so the first export's decks are retained.
    exports = {
        "revlogs/1.revlog": (
            [Card(10, 1, 70), Card(11, 2, 71)],
            [DeckWithPreset(71, 70, 5)],
        ),
        "updates/a/1.revlog": ([Card(11, 2, 71), Card(12, 3, 71)], []),
        "updates/b/1.revlog": ([Card(13, 4, 70), Card(12, 3, 71)], []),
    }
    rows = [
        (path, datetime(2024, 1, day), encode(Export([], *cards_and_decks, 0)))
        for day, (path, cards_and_decks) in enumerate(exports.items(), start=1)
    ]

    def create_files_df(file_rows):
        return spark.createDataFrame(file_rows, FLAT_TABLE_SCHEMAS["export_files"])

    dictionary = IdDictionary(spark, str(tmp_path / "private"))
    release = new_release()
    merge_exports(create_files_df(rows[:2]), release)
    files_before = data_files(release.root)
    card_files_before = data_files(release.path("cards"))
    altered_rows = [rows[0], (*rows[1][:2], rows[2][2])]
    for invalid_rows, partition in [
        (rows[1:], "decks/user_id=1"),
        (altered_rows, "cards/user_id=1"),
    ]:
        with pytest.raises(AdoptionError, match=partition):
            adopt_release(create_files_df(invalid_rows), dictionary, release)
    assert data_files(release.root) == files_before and not dictionary.exists()

    assert_same_rows(
        adopt_release(create_files_df(rows), dictionary, release), [("decks", 1)]
    )
    assert data_files(release.path("cards")) == card_files_before
    assert_same_rows(release.read("decks"), [(1, 0, 1, 0)])
    extend_release(create_files_df(rows[2:]), dictionary, release)
    assert_same_rows(release.read("cards"), [(1, 3, 3, 1), (1, 1, 1, 0)])
    with pytest.raises(AdoptionError, match="already"):
        adopt_release(create_files_df(rows), dictionary, release)
