"""Tests for publishing exports to a release: initial build, strict mode, resume and updates."""

import os
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from studylog.functions.paths import is_first_delivery, is_update
from studylog.plans import build, codes, publish
from studylog.plans.landing import restore_first_delivery, unnest_exports
from studylog.schemas import FLAT_TABLE_SCHEMAS
from studylog.sources.exports import read_export_folder
from studylog.sources.files import read_files
from studylog.sources.release import Release
from studylog.sources.tables import read_export_files, read_raw
from tests.support import brute_force
from tests.support.comparison import assert_same_rows
from tests.support.storage import data_files
from tests.support.tables import day
from tests.support.wire import Card, Export, Review, encode


@pytest.fixture(scope="module")
def odd_folder(spark, odd_dir):
    return restore_first_delivery(spark, odd_dir)


class ReadSpy:
    """Record the files read in each wave, optionally interrupting the job after `stop_after` waves."""

    def __init__(self):
        self.waves, self.stop_after = [], None

    def __call__(self, listing, root):
        if len(self.waves) == self.stop_after:
            raise InterruptedError
        self.waves.append({row.file_path for row in listing.collect()})
        return read_files(listing, root)

    def take(self):
        paths = set().union(*self.waves)
        self.waves, self.stop_after = [], None
        return paths


@pytest.fixture
def files_read(monkeypatch):
    spy = ReadSpy()
    monkeypatch.setattr(publish, "read_files", spy)
    return spy


def test_initial_build_writes_accepted_files(spark, data_dir):
    expected = brute_force.build_release_rows(brute_force.get_first_delivery(data_dir))
    assert_same_rows(publish.build_dataset_query(spark, data_dir), expected)


def test_rejected_files_are_reported_with_reasons(odd_dir, odd_folder, new_release):
    release = new_release()
    files = [
        file
        for file in brute_force.read_landed_files(odd_dir)
        if file.folder == "revlogs"
    ]
    expected = brute_force.get_rejections(files, reject_duplicates=True)
    assert_same_rows(publish.build_dataset(odd_folder, release), expected)
    assert_same_rows(
        publish.get_rejected_files_log(release).read().drop("batch"), expected
    )
    assert {row.n_files for row in release.partition_sizes().collect()} == {1}


@pytest.mark.parametrize("wave_bytes", [10, 1_000])
def test_strict_build_raises_with_file_name_and_writes_nothing(
    tmp_path, new_release, set_option, wave_bytes
):
    set_option(publish.WAVE_BYTES_SETTING, wave_bytes)
    payload = encode(Export([], [Card(1, 2, 3)], [], 0))
    folder = tmp_path / "exports"
    release = new_release()
    folder.mkdir()
    for name, content in {
        "1.revlog": payload,
        "2.revlog": b"",
        "notes.txt": b"?",
    }.items():
        (folder / name).write_bytes(content)
    publish.build_dataset(str(folder), new_release("faultless"), strict=True)

    # Synthetic data: an export truncated by one byte.
    (folder / "3.revlog").write_bytes(payload[:-1])
    with pytest.raises(publish.RejectedExportError, match=r"3\.revlog \(corrupt\)"):
        publish.build_dataset(str(folder), release, strict=True)
    assert not Path(release.root).exists()


def test_resumed_build_skips_completed_tables(
    odd_dir, odd_folder, new_release, monkeypatch
):
    release = new_release()
    original_write = Release.write

    def interrupt_write(self, table, df):
        if table != "cards":
            original_write(
                self, table, df if table == "decks" else df.filter("user_id = 1")
            )
        if table != "decks":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "write", interrupt_write)
        publish.build_dataset(odd_folder, release)
    deck_files = data_files(release.path("decks"))

    publish.build_dataset(odd_folder, release, resume=True)
    release_files = data_files(release.root)
    expected = brute_force.build_release_rows(brute_force.get_first_delivery(odd_dir))
    assert_same_rows(release.read_stacked(), expected)
    assert deck_files and data_files(release.path("decks")) == deck_files

    publish.build_dataset(odd_folder, release, resume=True)
    assert data_files(release.root) == release_files


def test_resumed_multi_wave_build_skips_processed_files(
    odd_dir, odd_folder, new_release, set_option, files_read
):
    exports = filter(Path.is_file, Path(odd_folder).glob("*.revlog"))
    set_option(
        publish.WAVE_BYTES_SETTING,
        sum(path.stat().st_size for path in exports) // 3 + 1,
    )
    release = new_release()
    files_read.stop_after = 2
    with pytest.raises(InterruptedError):
        publish.build_dataset(odd_folder, release)
    accepted_files = brute_force.get_first_delivery(odd_dir)
    processed_paths = files_read.take() & {file.path for file in accepted_files}
    assert 0 < len(processed_paths) < len(accepted_files)

    publish.build_dataset(odd_folder, release, resume=True)
    assert not processed_paths & files_read.take()
    assert_same_rows(
        release.read_stacked(), brute_force.build_release_rows(accepted_files)
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that writes an export of `n_cards` cards, advancing mtime by 1 s per call."""
    mtimes = count(1_700_000_000)

    def write_export(name, n_cards):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            encode(Export([], [Card(1, 2, 3)] * n_cards, [], 0))
        )
        os.utime(tmp_path / name, (0, next(mtimes)))

    return write_export


def test_merge_reapplies_update_after_rebuild(tmp_path, new_release, land):
    release = new_release()
    land("revlogs/1.revlog", n_cards=1)
    land("updates/1.revlog", n_cards=3)
    run_merge = partial(publish.merge_landing_area, str(tmp_path), release)
    run_build = partial(publish.build_dataset, str(tmp_path / "revlogs"), release)
    for job, n_cards in ((run_merge, 3), (run_build, 1), (run_merge, 3)):
        job()
        assert release.read("cards").count() == n_cards


def test_rebuild_uses_one_unnested_export_per_user(spark, tmp_path, new_release, land):
    release = new_release()
    data_dir = str(tmp_path / "raw")
    land("revlogs/7.revlog", n_cards=3)
    land("revlogs/007.revlog", n_cards=2)
    raw_tables = unnest_exports(
        read_export_folder(spark, str(tmp_path / "revlogs")), data_dir
    )
    build.rebuild_users(read_raw(spark, data_dir), release)
    assert (raw_tables["cards"].count(), release.read("cards").count()) == (5, 2)


def test_merge_reads_only_new_and_changed_files(
    tmp_path, new_release, files_read, land
):
    release = new_release()
    for user in (1, 2, 3):
        land(f"revlogs/{user}.revlog", n_cards=1)
    publish.build_dataset(str(tmp_path / "revlogs"), release)
    files_read.take()

    land("revlogs/2.revlog", n_cards=2)
    land("updates/3.revlog", n_cards=3)
    publish.merge_landing_area(str(tmp_path), release)
    assert files_read.take() == {"revlogs/2.revlog", "updates/3.revlog"}
    assert_same_rows(release.partition_sizes(), [("cards", n, n, 1) for n in (1, 2, 3)])


def test_each_partition_uses_latest_export_that_yields_rows(spark, data_dir):
    partitions = brute_force.partitions(brute_force.get_deliveries(data_dir))
    expected = [
        (*partition, path, len(rows)) for partition, (path, rows) in partitions.items()
    ]
    assert_same_rows(publish.merge_export_updates_query(spark, data_dir), expected)


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, new_release):
    files_df = read_export_files(spark, odd_dir)
    release = new_release()
    publish.merge_exports(files_df.filter(is_update()), release)
    publish.merge_exports(files_df.filter(is_first_delivery()), release)
    deliveries = brute_force.get_deliveries(odd_dir)
    assert_same_rows(release.read_stacked(), brute_force.build_release_rows(deliveries))

    files_before = data_files(release.root)
    rejected_df = publish.merge_exports(files_df, release)
    assert data_files(release.root) == files_before
    assert_same_rows(
        rejected_df, brute_force.get_rejections(deliveries, reject_duplicates=False)
    )


def test_old_codes_map_to_latest_export_codes(spark, data_dir):
    files = [file for file in brute_force.get_deliveries(data_dir) if file.is_usable]
    latest_by_user = {file.user_id: file for file in files}
    expected = []
    for file in files:
        if (latest := latest_by_user[file.user_id]) is not file:
            new_ids = brute_force.get_ids_in_code_order(latest.export)
            for kind, ids in brute_force.get_ids_in_code_order(file.export).items():
                new_codes = {raw_id: code for code, raw_id in enumerate(new_ids[kind])}
                metadata = (file.user_id, latest.path)
                expected += [
                    (file.path, kind, code, *metadata, new_codes.get(raw_id))
                    for code, raw_id in enumerate(ids)
                ]
    assert_same_rows(codes.map_release_codes_query(spark, data_dir), expected)


def test_export_without_learning_entry_overwrites_only_if_it_yields_reviews(
    spark, new_release
):
    def encode_export(*kinds):
        reviews = [
            Review(id=1, cid=1, button_chosen=3, review_kind=kind) for kind in kinds
        ]
        return encode(Export(reviews, [], [], 0))

    versions = [encode_export(0), encode_export(-1, 1, 1), encode_export(1, -1)]
    files = [
        (f"updates/{n}/1.revlog", day(n), payload) for n, payload in enumerate(versions)
    ]
    release = new_release()
    publish.merge_exports(
        spark.createDataFrame(files, FLAT_TABLE_SCHEMAS["export_files"]), release
    )
    assert release.read("revlogs").count() == 3
