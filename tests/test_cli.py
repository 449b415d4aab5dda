"""End-to-end CLI tests, from export files to a published and analysed release."""

import random
import re
from pathlib import Path

import pytest

from studylog import cli
from studylog.catalog import find_queries
from studylog.sources.release import Release
from studylog.streaming.totals import card_state_table
from tests.support.comparison import assert_same_rows
from tests.support.storage import data_files
from tests.support.tables import make_edge_case_export
from tests.support.wire import encode


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    """Create a work directory with synthetic landing files: two valid, one corrupt, one update."""
    work_dir = tmp_path_factory.mktemp("cli")
    rng = random.Random(5)
    payloads = {
        f"revlogs/{user}.revlog": encode(make_edge_case_export(rng, 40))
        for user in (1, 20)
    }
    payloads |= {
        "revlogs/3.revlog": b"\xff",
        "updates/may/3.revlog": encode(make_edge_case_export(rng, 30)),
    }
    for name, payload in payloads.items():
        path = work_dir / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(payload)
    return work_dir


@pytest.fixture(scope="module")
def run(spark, work):
    """Run an initial build, then yield a CLI runner that expands ~ to the work directory."""

    def run_command(command):
        cli.main([arg.replace("~", str(work)) for arg in command.split()])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "create_session", lambda: spark)
        run_command("build ~/landing/revlogs ~/release")
        run_command("unnest ~/landing/revlogs ~/raw")
        yield run_command


@pytest.fixture
def stored(spark, work):
    return lambda name: Release(spark, str(work / name)).read_stacked()


def collect_user_ids(rows):
    return {row.user_id for row in rows.collect()}


@pytest.mark.parametrize(
    "command",
    ["copy ~/release", "publish ~/release", "compact ~/release", "rebuild ~/raw"],
)
def test_release_commands_match_build_output(run, stored, command):
    target = command.split()[0]
    run(f"{command} ~/{target}")
    assert collect_user_ids(stored(target)) == {1, 20}
    assert_same_rows(stored(target), stored("release"))


def test_validate_merge_and_stream_read_entire_landing_area(run, stored, capsys):
    run("validate ~/landing ~/quarantine")
    assert re.search(r"revlogs/3\.revlog\|\s*corrupt", capsys.readouterr().out)
    run("merge ~/landing ~/merged")
    assert collect_user_ids(stored("merged")) == {1, 3, 20}
    run("stream dataset ~/landing/ ~/followed --landing-area")
    assert_same_rows(stored("followed"), stored("merged"))


def test_subset_with_defaults_explicit_filters_and_requests_file(run, stored, work):
    (work / "requests.csv").write_text("request_id,table_name,user_id\n1,,20\n")
    run("subset ~/release ~/sample")
    run("subset ~/release ~/named --tables cards --users 20 21")
    run("subset ~/release ~/requested --requests ~/requests.csv")
    release_df = stored("release")
    assert_same_rows(
        stored("sample"), release_df.filter("table_name = 'revlogs' AND user_id = 1")
    )
    assert_same_rows(
        stored("named"), release_df.filter("table_name = 'cards' AND user_id = 20")
    )
    assert_same_rows(stored("requested"), release_df.filter("user_id = 20"))


def test_views_are_saved_as_csv(run, work):
    run("view ~/release ~/one --user 20")
    run("export ~/release ~/all")
    assert len(data_files(str(work / "one"), ".csv")) == 3
    assert len(data_files(str(work / "all"), ".csv")) == 2


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        ("profile ~/release", 13),
        ("profile ~/release --approximate", 13),
        ("query user_summaries ~/release", 2),
        ("query cleaning_funnel ~/raw", 2),
        ("rebuild ~/raw ~/release --dry-run", 6),
        ("compare ~/release ~/release", 0),
        ("compare ~/release ~/nowhere", 6),
    ],
)
def test_output_option_writes_full_result(spark, run, tmp_path, command, n_rows):
    run(f"--output {tmp_path}/result {command}")
    assert spark.read.parquet(f"{tmp_path}/result").count() == n_rows


def test_streams_process_all_available_data(spark, run, stored, work):
    run("stream revlogs ~/raw/raw_reviews.parquet ~/streamed --state ~/private")
    run("stream card-state ~/raw/raw_reviews.parquet ~/cards --files-per-batch 1")
    assert_same_rows(
        stored("streamed"), stored("release").filter("table_name = 'revlogs'")
    )
    assert collect_user_ids(card_state_table(spark, str(work / "cards")).read()) == {
        1,
        20,
    }


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("build ~/landing/revlogs ~/strict --strict", "3.revlog (corrupt)"),
        ("build ~/nowhere ~/release", "There is no folder"),
        ("copy ~/nowhere ~/release", "There is no release"),
        ("query cleaning_funnel ~/release", "There is no table raw_reviews"),
    ],
)
def test_failure_prints_error_and_sets_exit_code(run, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 1
    assert message in capsys.readouterr().err


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in find_queries().items()
    }
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in descriptions if f"`{name}`" not in readme] == []


def test_scan_load_extend_and_copy_without(spark, run, stored, work, capsys):
    run("--output ~/scanned scan cards ~/release --users 20 404")
    assert collect_user_ids(spark.read.parquet(str(work / "scanned"))) == {20}
    run("load ~/release ~/warehouse --database from_cli")
    assert "from_cli.revlogs" in capsys.readouterr().out
    assert collect_user_ids(spark.table("from_cli.revlogs")) == {1, 20}

    run("extend ~/landing ~/ids ~/stable")
    assert collect_user_ids(stored("stable")) == {1, 3, 20}
    assert_same_rows(stored("stable").filter("user_id != 3"), stored("release"))

    run(
        "copy-without ~/raw ~/release ~/fewer-raw ~/fewer ~/receipts --users-table ~/scanned"
    )
    raw_df = spark.read.parquet(str(work / "fewer-raw" / "raw_reviews.parquet"))
    assert collect_user_ids(stored("fewer")) == collect_user_ids(raw_df) == {1}
    assert not list((work / "fewer").rglob("user_id=20"))
