"""Preview, profile and export the joined review view to CSV, for one user or all users."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studylog.operators.profiles import count_column_values, describe_counts
from studylog.operators.views import first_reviews, review_view
from studylog.operators.windows import Windows, plan_by_user
from studylog.schemas import USER_KEY, VIEW_COLUMNS
from studylog.scratch import scratch_path
from studylog.session import run_concurrently
from studylog.sources.csv_files import read_user_csv, write_user_csv
from studylog.sources.release import Release
from studylog.sources.tables import open_release, read_published

PREVIEW_ROWS = 5
EXAMPLE_USER = 42


class UserReport(NamedTuple):
    """One user's review view, preview and summary statistics, all without ``user_id``."""

    view: DataFrame
    preview: DataFrame
    statistics: DataFrame


def preview_reviews(
    revlogs: DataFrame, cards: DataFrame, decks: DataFrame, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the review view for each user's first ``count`` reviews."""
    return review_view(first_reviews(revlogs, count), cards, decks)


def describe_joined(
    revlogs: DataFrame, cards: DataFrame, decks: DataFrame
) -> DataFrame:
    """Compute exact per-user statistics for every column of the review view."""
    windows = plan_by_user(revlogs)
    return _describe(review_view(revlogs, cards, decks, windows), windows)


def export_review_views(
    revlogs: DataFrame, cards: DataFrame, decks: DataFrame, path: str
) -> None:
    """Write each user's view as one CSV file, in review order, under ``path/user_id=<n>``."""
    windows = plan_by_user(revlogs)
    write_user_csv(
        review_view(revlogs, cards, decks, windows), path, "review_th", windows
    )


def build_user_report(release: Release, user_id: int, path: str) -> UserReport:
    """Join one user's reviews to their cards and decks, reading only that user's partitions.

    Each section of the report is written as CSV under ``path/<section>/user_id=<n>``.
    """
    tables = release.read_tables([user_id])
    windows = plan_by_user(tables["revlogs"])
    view = windows.settle(review_view(**tables, windows=windows))
    report = UserReport(
        view=view,
        preview=view.orderBy("review_th", *VIEW_COLUMNS).limit(PREVIEW_ROWS),
        statistics=_describe(view, windows),
    )

    def write_section(section: str) -> None:
        order_column = "column_name" if section == "statistics" else "review_th"
        section_windows = windows if section == "view" else None
        write_user_csv(
            getattr(report, section), f"{path}/{section}", order_column, section_windows
        )

    run_concurrently(release.spark, write_section, UserReport._fields)
    return UserReport(*(df.drop("user_id") for df in report))


def _describe(view: DataFrame, windows: Windows) -> DataFrame:
    def compute_statistics(df: DataFrame, windows: Windows) -> DataFrame:
        counts = windows.settle(count_column_values(df, VIEW_COLUMNS, USER_KEY))
        return describe_counts(counts, VIEW_COLUMNS, windows, USER_KEY).drop("n_rows")

    return windows.chain(view, compute_statistics)


def preview_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each user's five earliest reviews, joined to their cards and decks."""
    return preview_reviews(**read_published(spark, data_dir))


def describe_joined_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics of the joined view per user, to spot users with unusual data."""
    return describe_joined(**read_published(spark, data_dir))


def export_review_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined view as one CSV file per user and return the rows read back."""
    path = scratch_path(spark, "views")
    export_review_views(**read_published(spark, data_dir), path=path)
    return read_user_csv(spark, path, VIEW_COLUMNS)


def user_review_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV, preview and statistics for example user 42 and return that user's view."""
    release = open_release(spark, data_dir)
    return build_user_report(release, EXAMPLE_USER, scratch_path(spark, "report")).view
