"""Build, publish and analyse flashcard study logs with Spark."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from studylog.audits.checksums import compare_releases
from studylog.audits.release import plan_rebuild
from studylog.catalog import find_queries
from studylog.operators.stacking import create_small_df
from studylog.plans import (
    adoption,
    build,
    codes,
    landing,
    layout,
    profile,
    publish,
    serving,
    stable_codes,
    transfer,
    views,
    withdrawal,
)
from studylog.schemas import FLAT_TABLE_SCHEMAS, TABLES, long_schema
from studylog.session import create_session
from studylog.sources.exports import read_export_folder
from studylog.sources.release import Release, UnknownOrderError
from studylog.sources.tables import read_raw
from studylog.sources.warehouse import IncompleteLoadError, Warehouse
from studylog.streaming import builds, totals
from studylog.streaming.runner import LandingArea, read_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

MAX_DISPLAY_ROWS = 40

_USER_FACING_ERRORS = (
    adoption.AdoptionError,
    FileNotFoundError,
    IncompleteLoadError,
    publish.RejectedExportError,
    stable_codes.MissingDictionaryError,
    transfer.ExtraPartitionsError,
    UnknownOrderError,
)

# Streaming job name -> (source table, function that starts the job).
_RELEASE_STREAMS = {
    "dataset": ("export_files", builds.stream_build_dataset),
    "revlogs": ("raw_reviews", builds.stream_build_revlogs),
}
_TABLE_STREAMS = {
    "new-reviews": ("export_files", builds.stream_new_reviews),
    "card-state": ("raw_reviews", totals.stream_card_state),
    "daily-totals": ("raw_reviews", totals.stream_daily_totals),
    "sessions": ("raw_reviews", totals.stream_study_sessions),
    "profile": ("pub_revlogs", totals.stream_profile),
}


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate every export under a folder, and list the rejected ones in a quarantine table."""
    files = read_export_folder(spark, args.landing, recursive=True)
    return landing.validate_exports(files, args.quarantine)


def _unnest(spark: SparkSession, args: Arguments) -> None:
    """Decode a folder of exports into the raw tables of a new data folder."""
    landing.unnest_exports(read_export_folder(spark, args.exports), args.data_dir)


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a release from a folder of exports, and report the rejected files."""
    options = {"strict": args.strict, "resume": args.resume, "users": args.users}
    return publish.build_dataset(args.exports, Release(spark, args.release), **options)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a release from a landing area with revlogs/ and updates/ folders."""
    return publish.merge_landing_area(args.landing, Release(spark, args.release))


def _extend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a release from a landing area, using stable codes from a stored id dictionary."""
    id_dictionary = stable_codes.IdDictionary(spark, args.dictionary)
    release = Release(spark, args.release)
    return stable_codes.extend_from_landing_area(args.landing, id_dictionary, release)


def _adopt(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill a new id dictionary from an existing release, and list the re-encoded partitions."""
    files = read_export_folder(spark, args.landing, recursive=True)
    id_dictionary = stable_codes.IdDictionary(spark, args.dictionary)
    return adoption.adopt_release(
        files, id_dictionary, Release.existing(spark, args.release)
    )


def _rebuild(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Rebuild the release partitions of the users in a data folder's raw tables."""
    raw = read_raw(spark, args.data_dir)
    release = Release(spark, args.release)
    if args.dry_run:
        return plan_rebuild(raw, release.read_tables())
    build.rebuild_users(raw, release)
    return None


def _view(spark: SparkSession, args: Arguments) -> DataFrame:
    """Preview and profile one user's joined reviews, and save them as CSV."""
    report = views.build_user_report(
        Release.existing(spark, args.release), args.user, args.target
    )
    report.preview.show()
    return report.statistics


def _scan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the selected users' rows from one table, scanning only their partitions."""
    return serving.scan_user(
        Release.existing(spark, args.release), args.table, _create_users_df(spark, args)
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load a release into three identically bucketed warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    job = serving.refresh_warehouse if args.changes else serving.load_warehouse
    load_result = job(Release.existing(spark, args.release), warehouse)
    for table, n_rows in load_result.n_rows.items():
        print(
            f"{args.database}.{table}: {n_rows} rows in {load_result.n_buckets} buckets"
        )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Save every user's joined reviews as one CSV file."""
    tables = Release.existing(spark, args.release).read_tables()
    views.export_review_views(**tables, path=args.target)


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the shape and summary statistics of a release's tables."""
    release = Release.existing(spark, args.release)
    if args.approximate:
        return profile.approx_profile_dataset(release.read_tables())
    return profile.profile_dataset(release)


def _copy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a release's data files, and list the partitions that exist only in the target."""
    report = transfer.copy_dataset(
        *_get_source_and_target(spark, args), exact=args.exact
    )
    print(f"{report.n_copied} file(s) copied. Partitions that only the target has:")
    return report.only_in_target


def _copy_without(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy raw tables and a release, excluding the given users, and list any unknown users."""
    source = withdrawal.UserDataStores(
        args.data_dir, Release.existing(spark, args.release)
    )
    target = withdrawal.UserDataStores(
        args.new_data_dir, Release(spark, args.new_release)
    )
    result = withdrawal.copy_without_users(
        source, target, _create_users_df(spark, args), args.receipts
    )
    return result.unknown_users


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a release in its public format, and list partitions that exist only in the target."""
    return transfer.publish_release(*_get_source_and_target(spark, args))


def _map_codes(spark: SparkSession, args: Arguments) -> None:
    """Write a table that maps the codes of older exports to those of the latest export."""
    codes.map_release_codes(
        read_export_folder(spark, args.landing, recursive=True), args.target
    )


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the partitions whose content differs between two releases."""
    return compare_releases(*_get_source_and_target(spark, args))


def _subset(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Copy a subset of a release's users and tables, given as options or in a CSV request file."""
    source, target = _get_source_and_target(spark, args)
    if args.requests:
        requests = spark.read.csv(
            args.requests, FLAT_TABLE_SCHEMAS["subset_requests"], header=True
        )
        return transfer.extract_requested_subset(source, target, requests)
    transfer.extract_user_subset(source, target, args.tables, args.users)
    return None


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a release into one sorted file per user and table."""
    layout.compact_user_files(*_get_source_and_target(spark, args))


def _number(spark: SparkSession, args: Arguments) -> None:
    """Store an older release's physical review order as the column review_th."""
    layout.number_stored_reviews(*_get_source_and_target(spark, args))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a release or a summary as files arrive in a folder."""
    table, start_job = (_RELEASE_STREAMS | _TABLE_STREAMS)[args.job]
    targets = [Release(spark, args.root) if args.job in _RELEASE_STREAMS else args.root]
    if args.job == "revlogs":
        if not args.state:
            raise SystemExit(
                "studylog: the revlogs stream needs a private --state folder."
            )
        targets.append(args.state)
    if not args.landing_area:
        stream = read_stream(spark, args.inbox, table, args.files_per_batch)
    elif table == "export_files":
        stream = LandingArea(spark, args.inbox)
    else:
        raise SystemExit(
            f"studylog: the {args.job} stream reads {table}, not export files."
        )
    start_job(stream, *targets, args.every).awaitTermination()


def _stream_view(spark: SparkSession, args: Arguments) -> None:
    """Join a file stream of published reviews to a release's cards and decks."""
    release = Release.existing(spark, args.release)
    stream = read_stream(spark, args.inbox, "pub_revlogs", args.files_per_batch)
    cards = release.read("cards")
    decks = release.read("decks")
    builds.stream_review_view(
        stream, cards, decks, args.root, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report, audit or model by name on a data folder or a release."""
    return find_queries()[args.query](spark, args.data_dir)


def _create_users_df(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.users_table:
        return spark.read.parquet(args.users_table)
    return create_small_df(spark, long_schema("user_id"), zip(args.users))


def _get_source_and_target(
    spark: SparkSession, args: Arguments
) -> tuple[Release, Release]:
    return Release.existing(spark, args.source), Release(spark, args.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studylog", description=__doc__)
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries that the query command can run.")

    def add_command(
        name: str, handler: Command, *path_args: str, **choices: Sequence[str]
    ):
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument, values in choices.items():
            command.add_argument(
                argument, choices=values, metavar=argument, help="%(choices)s"
            )
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    add_command("validate", _validate, "landing", "quarantine")
    add_command("unnest", _unnest, "exports", "data_dir")
    command = add_command("build", _build, "exports", "release")
    command.add_argument(
        "--strict", action="store_true", help="fail on any faulty file"
    )
    command.add_argument(
        "--resume", action="store_true", help="skip what is already built"
    )
    command.add_argument("--users", nargs="+", type=int, help="build only these users")
    add_command("merge", _merge, "landing", "release")
    add_command("extend", _extend, "landing", "dictionary", "release")
    add_command("adopt", _adopt, "landing", "dictionary", "release")
    command = add_command("rebuild", _rebuild, "data_dir", "release")
    command.add_argument(
        "--dry-run", action="store_true", help="only show what would change"
    )
    command = add_command("view", _view, "release", "target")
    command.add_argument("--user", type=int, required=True)
    for command in (
        add_command("scan", _scan, "release", table=TABLES),
        add_command(
            "copy-without",
            _copy_without,
            *("data_dir", "release", "new_data_dir", "new_release", "receipts"),
        ),
    ):
        user_options = command.add_mutually_exclusive_group(required=True)
        user_options.add_argument("--users", nargs="+", type=int)
        user_options.add_argument(
            "--users-table", help="a Parquet table with a user_id column"
        )
    command = add_command("load", _load, "release", "warehouse")
    command.add_argument("--database", default="studylog")
    command.add_argument(
        "--changes", action="store_true", help="read only the changed partitions"
    )
    add_command("export", _export, "release", "target")
    command = add_command("profile", _profile, "release")
    command.add_argument(
        "--approximate", action="store_true", help="use sketches, in one pass"
    )
    command = add_command("copy", _copy, "source", "target")
    command.add_argument(
        "--exact", action="store_true", help="refuse a target with other users"
    )
    add_command("publish", _publish, "source", "target")
    add_command("map-codes", _map_codes, "landing", "target")
    add_command("compare", _compare, "source", "target")
    command = add_command("subset", _subset, "source", "target")
    command.add_argument(
        "--tables", nargs="+", choices=TABLES, default=transfer.SAMPLE_TABLES
    )
    command.add_argument("--users", nargs="+", type=int, default=transfer.SAMPLE_USERS)
    command.add_argument(
        "--requests", help="a CSV file of request_id, table_name and user_id"
    )
    add_command("compact", _compact, "source", "target")
    add_command("number", _number, "source", "target")
    stream = add_command(
        "stream", _stream, "inbox", "root", job=[*_RELEASE_STREAMS, *_TABLE_STREAMS]
    )
    stream.add_argument(
        "--landing-area",
        action="store_true",
        help="take all new export files in each batch",
    )
    stream.add_argument("--state", help="where the revlogs stream keeps raw entries")
    for command in (
        stream,
        add_command("stream-view", _stream_view, "release", "inbox", "root"),
    ):
        command.add_argument(
            "--every", help='keep polling, for example every "1 minute"'
        )
        command.add_argument("--files-per-batch", type=int)
    add_command("query", _query, "data_dir", query=list(find_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then preview its result or write it in full to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in find_queries().items():
            print(f"{name:<27}{query.__doc__}")
        return
    try:
        result = args.run(create_session(), args)
    except _USER_FACING_ERRORS as error:
        parser.exit(1, f"studylog: {error}\n")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
