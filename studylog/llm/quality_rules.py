"""Rule-based quality filtering using per-document signals and per-host boilerplate detection.

A page made mostly of lines repeated across its host has little value, even if it is well written.
Lines are counted by hash, and only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.columns import let, named, split_lines, with_struct_fields
from studylog.llm.corpus import (
    attach,
    document_key,
    read_documents,
    run_staged_job,
    text_or_empty,
)
from studylog.operators.lookups import join_aggregate
from studylog.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules."""

    min_words: int = 50
    """A text with fewer words fails the base rules."""
    max_repeat_percent: int = 50
    """A text with a higher percentage of its words in repeated trigrams fails the base rules."""
    max_line_documents: int = 10
    """To be boilerplate, a line must appear in more than this many of its host's documents."""
    max_line_share: float = 0.001
    """To be boilerplate, it must also appear in more than this fraction of the host's documents."""
    min_kept_percent: int = 50
    """A document fails if a lower percentage of its words remains after boilerplate removal."""


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    host: str = "source",
) -> DataFrame:
    """Remove per-host boilerplate from ``text`` and evaluate the quality rules on each document.

    Adds the `text_signals` of the original text and ``base_failed``; ``removed_lines`` (zero-based
    positions) and ``n_removed_words``; and ``kept``, which is false if the base rules failed or too
    little of the text remains. Lines are compared after lowercasing, collapsing whitespace and
    normalising digit sequences. Blank lines are never removed.

    A null text is treated as empty and fails. Null hosts are grouped as one host, as is a whole
    table without the ``host`` column. Duplicate rows count as one document per host. Texts are
    never truncated, and are not shuffled if the caller does not select the cleaned ``text``.
    """
    host_col = F.col(host) if host in docs.columns else F.lit("")
    doc_key = document_key(host_col)
    boilerplate = run_staged_job(
        docs, lambda: _find_boilerplate(docs, doc_key, host_col, thresholds)
    )
    docs_with_signals = with_struct_fields(docs, text_signals(text_or_empty()))
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    has_excess_boilerplate = (
        100 * (n_words - n_removed_words) < thresholds.min_kept_percent * n_words
    )
    removed_lines = F.coalesce("removed_lines", F.array())
    return attach(docs_with_signals, boilerplate, doc_key).withColumns(
        {
            "text": _remove_lines(text_or_empty(), removed_lines),
            "removed_lines": removed_lines,
            "n_removed_words": n_removed_words,
            "base_failed": base_failed,
            "kept": ~base_failed & ~has_excess_boilerplate,
        }
    )


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for a text, splitting words on ASCII whitespace.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by trigrams that occur more than once.
    """
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

    def build_signals(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
        }
        return named(**{name: count.cast("long") for name, count in counts.items()})

    return let(_extract_words(text), build_signals)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to avoid pairwise comparisons.

    Each trigram is packed into an integer (``hash << 32 | start``), so a cheap numeric sort finds
    the few candidate duplicates. Those are then sorted by their text to rule out hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def find_duplicates(values: Column, key) -> Column:
        def matches_neighbour(
            sorted_values: Column, value: Column, idx: Column
        ) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, idx + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return let(
            F.sort_array(values),
            lambda sorted_values: F.filter(
                sorted_values,
                lambda value, idx: matches_neighbour(sorted_values, value, idx),
            ),
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return named(run=F.concat_ws(" ", *get_trigram(start)), start=start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts, lambda start, idx: F.least(start - F.get(starts, idx - 1), F.lit(3))
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, n: acc + n)

    packed_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(
            start.cast("long")
        ),
    )
    candidates = find_duplicates(packed_trigrams, lambda value: F.shiftright(value, 32))
    repeated_trigrams = find_duplicates(
        F.transform(candidates, unpack_trigram), lambda value: value["run"]
    )
    return let(F.sort_array(repeated_trigrams["start"]), count_covered_words)


def _find_boilerplate(
    docs: DataFrame, doc_key: Column, host_col: Column, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each ``doc`` that has boilerplate."""
    texts = docs.select(
        doc_key.alias("doc"),
        F.xxhash64(host_col).alias("host"),
        text_or_empty().alias("text"),
    )
    lines = stage(_hash_lines(texts))
    # The distinct counts shuffle on `doc` as well as the line or host, which avoids hot-key skew.
    host_doc_counts = texts.groupBy("host").agg(
        F.count_distinct("doc").alias("host_docs")
    )
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("doc").alias("n_docs"))
        .filter(F.col("n_docs") > thresholds.max_line_documents)
    )
    frequent_lines = join_aggregate(repeated_lines, host_doc_counts, "host").filter(
        F.col("n_docs") > thresholds.max_line_share * F.col("host_docs")
    )
    boilerplate_lines = lines.join(
        stage(frequent_lines.select("host", "line")), ["host", "line"], "left_semi"
    )
    boilerplate_by_doc = boilerplate_lines.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("position", "n_words"))).alias("lines")
    )
    n_words = F.aggregate(
        "lines.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return boilerplate_by_doc.select(
        "doc",
        F.col("lines.position").alias("removed_lines"),
        n_words.alias("n_removed_words"),
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc",
        "host",
        F.posexplode(split_lines(F.col("text"))).alias("position", "line"),
    )
    normalised = F.regexp_replace(F.lower(F.concat_ws(" ", "words")), "[0-9]+", "0")
    return (
        lines.filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("words", _extract_words(F.col("line")))
        .withColumns({"line": F.xxhash64(normalised), "n_words": F.size("words")})
        .drop("words")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.concat_ws(
            "\n", F.transform(remaining_positions, lambda idx: F.get(lines, idx))
        )

    return F.when(F.size(positions) == 0, text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, boilerplate counts and pass/fail flags."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id, [source] AS host, (doc_id, md5(text)) AS doc,
           coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words
    FROM documents),
lines AS (
    SELECT row, host, doc, line, regexp_extract_all(line, '{WORD_PATTERN}') AS parts,
           regexp_replace(lower(array_to_string(parts, ' ')), '[0-9]+', '0', 'g') AS key
    FROM (SELECT row, host, doc, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE len(parts) > 0),
hosts AS (SELECT host, count(DISTINCT doc) AS host_docs FROM docs GROUP BY host),
keys AS (
    SELECT host, key, count(DISTINCT doc) > greatest(10, 0.001 * host_docs) AS frequent
    FROM lines JOIN hosts USING (host) GROUP BY host, key, host_docs),
line_counts AS (
    SELECT row, count(*) - count(DISTINCT line) AS dups, count(*) FILTER (frequent) AS lost_lines,
           sum(len(parts)) FILTER (frequent) AS lost_words
    FROM lines JOIN keys USING (host, key) GROUP BY row),
runs AS (
    SELECT row, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY row ORDER BY place)),
repeated AS (
    SELECT row, place FROM runs WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, run) > 1),
repeats AS (
    SELECT row, count(DISTINCT covered) AS n_covered
    FROM (SELECT row, unnest(range(place, place + 3)) AS covered FROM repeated) GROUP BY row)
SELECT doc_id, len(words) AS n_words,
       len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '{SYMBOL_PATTERN}')) AS n_symbols,
       coalesce(dups, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(lost_words, 0) <= n_words AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines,
       coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN line_counts USING (row) LEFT JOIN repeats USING (row)
"""
