"""Main text extraction from web pages, using per-host consensus on the content path.

Single-page heuristics are unreliable: a long discussion or teaser may outscore a short article.
Pages on the same host share a few templates, so each page votes for the tag-and-class path of its
best container (`page_outline`). Votes are counted per host, and a second pass extracts the text
using the host's consensus paths. Votes are partially aggregated, so large hosts cause no skew.

The same votes identify boilerplate notices inside the article that have no recognisable tag or
class name: paths below the container that hold identical text in most of the host's articles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.llm.columns import temp_column_name, with_struct_fields
from studylog.llm.corpus import read_corpus_table, run_staged_job, spread
from studylog.llm.page_outline import OutlineParser, inserts, article_fingerprint
from studylog.llm.tasks import chunk_slices
from studylog.operators.lookups import join_aggregate
from studylog.scratch import stage

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class ConsensusSettings:
    """Thresholds for selecting a host's consensus paths and boilerplate notices."""

    min_votes: int = 2
    min_percent_of_best: int = 25
    """Minimum votes for an additional template, as a percentage of the top path's votes."""
    max_paths: int = 8
    """Maximum paths per host. Pages with rarer templates fall back to their own best container."""
    min_notice_stories: int = 5
    """Minimum distinct articles that must share an insert at one path for it to be a notice."""
    min_notice_percent: int = 60
    """Minimum percentage of the articles with that container path that must share the insert."""


def extract_main_text(
    pages: DataFrame, settings: ConsensusSettings = ConsensusSettings()
) -> DataFrame:
    """Add the ``text`` of each page's article, its ``n_chars``, and where it was found.

    ``pages`` has a ``url`` and its ``html``. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles, hidden elements and reader comments are removed. Character references
    are decoded, whitespace within a block collapses to one space, and each block becomes one line.
    ``content_path`` is the container's path, and ``by_consensus`` flags a host consensus path.
    A box or paragraph with a class is also a notice if most of a host's articles repeat it verbatim.
    Plain paragraphs, headings, lists and tables never are, and versions of an article count once.

    Null or empty html, or a page without an article, yields empty text. A page whose url is null
    or has no host, or that matches no consensus path, falls back to its own best container.
    Duplicate pages vote once, but all get their text. Pages are never truncated by length or depth.
    """
    return extract_by_paths(pages, find_consensus_paths(pages, settings))


def find_consensus_paths(
    pages: DataFrame, settings: ConsensusSettings = ConsensusSettings()
) -> DataFrame:
    """Return each ``host`` with its ``paths``, sorted by descending votes, then alphabetically.

    ``notices`` holds the fingerprints of the inserts to remove. Each appears in most articles of a
    consensus path, so their number scales with page size rather than host size.

    The result can be saved and applied to later crawls of the same hosts with `extract_by_paths`.
    """

    def compute_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "path": pa.string(),
            "story": pa.int64(),
            "inserts": pa.list_(pa.int64()),
        }
        for markup in batches:
            yield pa.array(
                list(map(_compute_page_vote, _parse_outlines(markup))),
                pa.struct(fields),
            )

    def compute() -> DataFrame:
        vote_udf = F.arrow_udf(
            compute_votes, "path string, story long, inserts array<long>"
        )
        host_pages = pages.filter(_extract_host().isNotNull()).select(
            _extract_host().alias("host"),
            F.xxhash64("url", "html").alias("page"),
            "html",
        )
        votes = stage(
            with_struct_fields(host_pages, vote_udf("html")).drop("html")
        ).filter("path IS NOT NULL")
        consensus_paths = _rank_consensus_paths(votes, settings).join(
            _find_boilerplate_notices(votes, settings), ["host", "path"], "left"
        )
        sorted_paths = F.sort_array(F.collect_list(F.struct("place", "path")))
        notices = F.sort_array(F.array_distinct(F.flatten(F.collect_list("notices"))))
        return consensus_paths.groupBy("host").agg(
            sorted_paths["path"].alias("paths"), notices.alias("notices")
        )

    return run_staged_job(pages, compute)


def _compute_page_vote(
    outline: OutlineParser,
) -> tuple[str | None, int | None, list[int]]:
    """Return a page's best container path, article fingerprint and insert fingerprints.

    Only inserts shorter than half of the article are included.
    """
    if not (best := outline.best_container()):
        return None, None, []
    lines = outline.lines_of(outline.containers_at(path := best.path()))
    n_chars = sum(len(line.text) for line in lines)
    insert_fingerprints = [
        insert.mark for insert in inserts(lines) if 2 * insert.n_chars < n_chars
    ]
    return path, article_fingerprint(lines), insert_fingerprints


def _rank_consensus_paths(votes: DataFrame, settings: ConsensusSettings) -> DataFrame:
    """Return each consensus ``path`` per ``host``, with its rank in ``place``."""
    rank_window = Window.partitionBy("host").orderBy(F.desc("n_votes"), "path")
    top_paths = (
        votes.groupBy("host", "path")
        .agg(F.count_distinct("page").alias("n_votes"))
        .filter(F.col("n_votes") >= settings.min_votes)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= settings.max_paths)
    )
    return top_paths.withColumn("best", F.first("n_votes").over(rank_window)).filter(
        100 * F.col("n_votes") >= settings.min_percent_of_best * F.col("best")
    )


def _find_boilerplate_notices(
    votes: DataFrame, settings: ConsensusSettings
) -> DataFrame:
    """Return the boilerplate ``notices`` for each ``host`` and ``path`` that has any."""
    template_keys = ["host", "path"]
    n_articles = F.count_distinct("story")
    frequent_inserts = (
        votes.select(*template_keys, "story", F.explode("inserts").alias("mark"))
        .groupBy(*template_keys, "mark")
        .agg(n_articles.alias("n_with"))
        .filter(F.col("n_with") >= settings.min_notice_stories)
    )
    return (
        join_aggregate(
            frequent_inserts,
            votes.groupBy(*template_keys).agg(n_articles.alias("n_all")),
            template_keys,
        )
        .filter(100 * F.col("n_with") >= settings.min_notice_percent * F.col("n_all"))
        .groupBy(*template_keys)
        .agg(F.collect_list("mark").alias("notices"))
    )


def extract_by_paths(pages: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Extract text like `extract_main_text`, using a stored `find_consensus_paths` result.

    Spark has size statistics for the stored table. It broadcasts a small one to avoid shuffling
    the pages, and otherwise splits the skewed partitions of large hosts.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fields = {
            "text": pa.string(),
            "content_path": pa.string(),
            "by_consensus": pa.bool_(),
        }
        for markup, *host_columns in batches:
            for rows in chunk_slices(markup):
                host_values = (column[rows].to_pylist() for column in host_columns)
                results = map(
                    _extract_page_text, _parse_outlines(markup[rows]), *host_values
                )
                yield pa.array(list(results), pa.struct(fields))

    host = temp_column_name()
    paths = temp_column_name()
    notices = temp_column_name()
    consensus_paths = consensus_paths.select("host", "paths", "notices").toDF(
        host, paths, notices
    )
    extract_udf = F.arrow_udf(
        extract_batches, "text string, content_path string, by_consensus boolean"
    )
    joined = pages.join(consensus_paths, _extract_host() == F.col(host), "left")
    extracted = with_struct_fields(joined, extract_udf("html", paths, notices)).drop(
        host, paths, notices
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _parse_outlines(markup: pa.Array) -> Iterator[OutlineParser]:
    for page in markup.cast(pa.large_binary()):
        yield OutlineParser((page.as_py() or b"").decode("utf-8-sig", "replace"))


def _extract_page_text(
    outline: OutlineParser, paths: list[str] | None, notices: list[int] | None
) -> tuple[str, str | None, bool]:
    for path in paths or ():
        if containers := outline.containers_at(path):
            return outline.text_of(containers, set(notices)), path, True
    best = outline.best_container()
    if not best:
        return "", None, False
    return outline.text_of(outline.containers_at(best.path())), best.path(), False


def html_extraction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page using its host's consensus paths."""
    pages = spread(
        read_corpus_table(spark, data_dir, "pages"), F.xxhash64("url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars", "content_path", "by_consensus"
    )
