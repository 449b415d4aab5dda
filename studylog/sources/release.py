"""A release: three published tables under one root, as ``<table>/user_id=<n>/data.parquet``."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog import folders
from studylog.operators.stacking import create_empty_df, create_small_df, stack_tables
from studylog.operators.windows import Windows, plan_by_user
from studylog.schemas import PUBLISHED_COLUMNS, REVLOG_COLUMNS, TABLES, long_schema
from studylog.session import run_concurrently
from studylog.sources.files import arrow_can_open, find_existing_paths, list_tree
from studylog.sources.footers import count_listed_files
from studylog.sources.partitions import read_user_partitions, write_user_partitions

DATA_SUFFIX = ".parquet"

_PARALLEL_LISTING_THRESHOLD = 32

# Matches a data file path. Names starting with a dot or underscore are incomplete or private files.
_DATA_FILE_PATTERN = r"\A([a-z]+)/user_id=(-?[0-9]+)/[^._/][^/]*\.parquet\z"

# The review table's columns, keyed by order column. A build numbers reviews from 1 as review_th;
# imported tables may instead have a row_pos with gaps.
_REVLOG_LAYOUTS = {
    "review_th": ("user_id", *REVLOG_COLUMNS, "review_th"),
    "row_pos": ("user_id", "row_pos", *REVLOG_COLUMNS),
}


class UnknownOrderError(ValueError):
    """Raised when a user's reviews span multiple files and have no order column."""


@dataclass(frozen=True)
class Release:
    """Reads and writes the tables under ``root``. A table that was never written is empty.

    Attributes:
        order: The reviews' order column, if known. Otherwise it is inferred from a stored file.
    """

    spark: SparkSession
    root: str
    order: str | None = None

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Release":
        """Open an existing release, so that a mistyped root raises instead of reading as empty."""
        release = cls(spark, root)
        if not release.exists():
            raise FileNotFoundError(f"There is no release at {root}.")
        return release

    def exists(self) -> bool:
        """Return whether any of the tables has been written."""
        return any(folders.exists(self.spark, self.path(table)) for table in TABLES)

    def path(self, table: str) -> str:
        """Return the directory of a table."""
        if table not in TABLES:
            raise ValueError(
                f"Unknown table {table!r}; a release has {', '.join(TABLES)}."
            )
        return f"{self.root.rstrip('/')}/{table}"

    def read(
        self, table: str, users: Iterable[int] | DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally only for ``users``, given as ids or as a ``user_id`` column.

        Only the selected users' partitions are listed and opened, regardless of their number.

        Reviews include the order column they were stored with. Legacy files have none and record
        chronology only as physical row order, which is then read as ``review_th``.
        """
        return self.read_with_files(table, users).drop("file_name", "file_row")

    def read_with_files(
        self, table: str, users: Iterable[int] | DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, adding each row's ``file_name`` and 1-based file position ``file_row``."""
        paths = self._folders(table, users)
        if table != "revlogs":
            return self._scan(table, ("user_id", *PUBLISHED_COLUMNS[table]), paths)
        stored_order = self.order_column() if users is None else self._order_in(paths)
        rows = self._scan(table, _REVLOG_LAYOUTS[stored_order or "review_th"], paths)
        if stored_order is None:
            _require_one_file_per_user(rows.filter(F.col("review_th").isNull()))
        if stored_order == "row_pos":
            return rows
        return rows.withColumn("review_th", F.coalesce("review_th", "file_row"))

    def read_in_file_order(self) -> DataFrame:
        """Read the reviews numbered by physical row order, ignoring any stored order column."""
        rows = self._scan(
            "revlogs", ("user_id", *REVLOG_COLUMNS), self._folders("revlogs")
        )
        _require_one_file_per_user(rows)
        return rows.drop("file_name").withColumnRenamed("file_row", "review_th")

    def read_tables(self, users: Iterable[int] | None = None) -> dict[str, DataFrame]:
        """Read all three tables, keyed by name."""
        users = None if users is None else list(users)
        return dict(
            zip(
                TABLES,
                run_concurrently(self.spark, lambda t: self.read(t, users), TABLES),
            )
        )

    def read_stacked(self) -> DataFrame:
        """Return the union of all tables, with each row labelled by ``table_name``."""
        return stack_tables(self.read_tables())

    def partition_sizes(self) -> DataFrame:
        """Return the row count and data file count of every stored partition."""

        def count_rows_and_files(table: str) -> DataFrame:
            rows = self._scan(table, ("user_id",), self._folders(table))
            rows_per_file = rows.groupBy("user_id", "file_name").count()
            return rows_per_file.groupBy("user_id").agg(
                F.sum("count").alias("n_rows"), F.count("*").alias("n_files")
            )

        return stack_tables(
            dict(
                zip(TABLES, run_concurrently(self.spark, count_rows_and_files, TABLES))
            )
        )

    def data_files(self) -> DataFrame:
        """List all data files, each with its ``table_name`` and ``user_id``."""
        use_arrow = arrow_can_open(self.spark, self.root)
        listing = (
            list_tree(self.spark, self.root, TABLES)
            if use_arrow
            else self._hadoop_listing()
        )
        return listing.filter(
            F.col("is_file") & F.col("file_path").rlike(_DATA_FILE_PATTERN)
        ).select(
            F.regexp_extract("file_path", _DATA_FILE_PATTERN, 1).alias("table_name"),
            F.regexp_extract("file_path", _DATA_FILE_PATTERN, 2)
            .try_cast("long")
            .alias("user_id"),
            "file_path",
            "n_bytes",
            "modified_at",
        )

    def rows_in(self, files: DataFrame) -> dict[str, int] | None:
        """Count rows per table in a subset of `data_files`. Return None if Arrow cannot open them."""
        if not arrow_can_open(self.spark, self.root):
            return None
        table = F.regexp_extract("file_path", _DATA_FILE_PATTERN, 1)
        row_counts = count_listed_files(files, self.root).groupBy(table).sum("n_rows")
        return dict.fromkeys(TABLES, 0) | dict(row_counts.collect())

    def write(self, table: str, rows: DataFrame) -> None:
        """Overwrite the partitions of the users in ``rows``, leaving all others unchanged."""
        self._write(table, rows, hot=False)

    def write_review_part(self, rows: DataFrame, windows: Windows) -> None:
        """Write the reviews from one part of a per-user `Windows.split`, given its windows."""
        if windows.has_hot_groups:
            self._write("revlogs", rows, hot=True)
        else:
            self.write("revlogs", rows)

    def _write(self, table: str, rows: DataFrame, *, hot: bool) -> None:
        path = self.path(table)
        order = None
        columns = ("user_id", *PUBLISHED_COLUMNS[table])
        if table == "revlogs":
            order = self.ordered_by(
                _find_order_column(rows.columns) or "review_th"
            ).order
            columns = _REVLOG_LAYOUTS[order]
        write_user_partitions(rows.select(*columns), path, order, "parquet", hot=hot)

    def write_tables(
        self,
        tables: Mapping[str, DataFrame],
        transform_reviews: Callable[
            [DataFrame, Windows], DataFrame
        ] = lambda rows, windows: rows,
    ) -> None:
        """Write several tables concurrently, first checking reviews for skew to split hot users.

        ``transform_reviews`` is applied to the reviews before writing, as in `Windows.chain`.
        Except for hot users, the transform and the write share one shuffle.
        """

        def write_table(table: str) -> None:
            rows = tables[table]
            if table == "revlogs":
                splits = plan_by_user(rows).split(rows)
                parts = [
                    (transform_reviews(df, windows), windows) for df, windows in splits
                ]
                release = self.ordered_by(
                    _find_order_column(parts[0][0].columns) or "review_th"
                )
                run_concurrently(
                    self.spark, lambda part: release.write_review_part(*part), parts
                )
            else:
                self.write(table, rows)

        run_concurrently(self.spark, write_table, tables)

    def ordered_by(self, order: str) -> "Release":
        """Return a copy with the order column set. Raise if the stored reviews use another one."""
        if self.order or self._any_file(self._all_folders("revlogs")):
            if order != (self.order_column() or "review_th"):
                raise ValueError(
                    f"The reviews in {self.root} are not ordered by {order}."
                )
        return replace(self, order=order)

    def order_column(self) -> str | None:
        """Return the order column of the stored reviews, or None if they have none."""
        return self._order_in(self._all_folders("revlogs"))

    def require_outside(self, private_root: str) -> None:
        """Raise if ``private_root`` is inside the release, which would leak raw ids or timestamps."""
        private_path, public_path = (
            folders.qualify_path(self.spark, root) for root in (private_root, self.root)
        )
        if f"{private_path}/".startswith(f"{public_path}/"):
            raise ValueError(
                f"{private_root} holds raw ids, and must lie outside the release."
            )

    def _order_in(self, user_dirs: Iterable[str]) -> str | None:
        if self.order:
            return self.order
        sample_file = self._any_file(user_dirs)
        return sample_file and _find_order_column(
            self.spark.read.parquet(sample_file).columns
        )

    def _any_file(self, user_dirs: Iterable[str]) -> str | None:
        for user_dir in user_dirs:
            for name in folders.iter_child_names(self.spark, user_dir):
                if name.endswith(DATA_SUFFIX) and not name.startswith((".", "_")):
                    return f"{user_dir}/{name}"
        return None

    def _all_folders(self, table: str) -> Iterator[str]:
        for name in folders.iter_child_names(self.spark, self.path(table)):
            if name.startswith("user_id="):
                yield f"{self.path(table)}/{name}"

    def _folders(
        self, table: str, users: Iterable[int] | DataFrame | None = None
    ) -> list[str]:
        """Return the table directory or the given users' directories, skipping missing paths.

        For a DataFrame of users, the existence checks run on executors. The driver collects one
        path per directory to read, which is less than the file index Spark keeps for any scan.
        """
        root = self.path(table)
        if not folders.exists(self.spark, root):
            return []
        if users is None:
            return [root]
        if not isinstance(users, DataFrame):
            user_ids = sorted({int(user) for user in users})
            if len(user_ids) <= _PARALLEL_LISTING_THRESHOLD:
                paths = (f"{root}/user_id={user}" for user in user_ids)
                return [path for path in paths if folders.exists(self.spark, path)]
            users = create_small_df(self.spark, long_schema("user_id"), zip(user_ids))
        dir_name = F.concat(
            F.lit("user_id="), F.col("user_id").cast("long").cast("string")
        )
        candidate_paths = users.select(dir_name.alias("file_path")).dropna().distinct()
        return [
            f"{root}/{path}"
            for path in sorted(find_existing_paths(candidate_paths, root))
        ]

    def _hadoop_listing(self) -> DataFrame:
        """List the tables' non-hidden files using Spark's file listing, without opening them."""
        paths = [path for table in TABLES for path in self._folders(table)]
        return self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).select(
            F.substring_index("path", "/", -3).alias("file_path"),
            F.lit(True).alias("is_file"),
            F.col("length").alias("n_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )

    def _scan(self, table: str, columns: Iterable[str], paths: list[str]) -> DataFrame:
        schema = long_schema(*columns)
        if not paths:
            output_schema = schema.add("file_name", "string").add("file_row", "long")
            return create_empty_df(self.spark, output_schema)
        options = {"format": "parquet", "pathGlobFilter": f"*{DATA_SUFFIX}"}
        return read_user_partitions(
            self.spark, self.path(table), paths, schema, **options
        ).select(
            *columns,
            F.col("_metadata.file_name").alias("file_name"),
            (F.col("_metadata.row_index") + 1).alias("file_row"),
        )


def _find_order_column(columns: Iterable[str]) -> str | None:
    """Return the column that orders a user's reviews, or None if ``columns`` has none."""
    return next((name for name in _REVLOG_LAYOUTS if name in columns), None)


def _require_one_file_per_user(unordered_df: DataFrame) -> None:
    file_counts = unordered_df.groupBy("user_id").agg(
        F.count_distinct("file_name").alias("n_files")
    )
    violation = file_counts.filter(F.col("n_files") > 1).first()
    if violation:
        raise UnknownOrderError(
            f"user_id={violation.user_id} has {violation.n_files} review files, so their row order"
            " does not tell the order of the reviews."
        )
