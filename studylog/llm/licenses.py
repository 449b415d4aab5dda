"""Detect licences and rights statements in documents.

A single-pass keyword prefilter selects the candidate rules for each text. A sweep over their
matches then drops those subsumed by a more specific match. Everything runs as built-in Spark
functions in the scan stage, without a shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.columns import let, lower_ascii, named, with_struct_fields
from studylog.llm.corpus import read_documents, text_or_empty
from studylog.llm.license_rules import CONFIDENCE, RULES, Priority, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_TYPE = (
    "array<struct<number: int, label: string, keywords: array<string>, regex: string,"
    " priority: int, confidence: double, base: boolean>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add licence detection columns to each document. Positions are zero-based word offsets.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased; ``n_words``
    is the word count. ``detections`` lists the matches that are not subsumed, each with its
    ``label``, ``start``, ``end`` (exclusive) and ``confidence``, and ``score`` is the highest
    confidence. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise all base
    rule matches, including subsumed ones. ``labels`` is the sorted, deduplicated, comma-separated
    list of base and detection labels.

    Null, empty and unmatched texts get empty labels, null positions and a score of 0. Rows are
    scanned independently, so ids and duplicate rows have no effect, and texts are not truncated.
    If two matches have the same span and priority, the match from the earlier rule is kept.
    """

    def scan(words: Column) -> Column:
        return let(
            _find_matches(words, rules),
            lambda matches: _summarise_matches(words, matches),
        )

    words = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0)
    return with_struct_fields(docs, let(words, scan))


def _build_rules_literal(rules: Sequence[Rule]) -> Column:
    """Build a literal array of rules, with regexes for indexed text like ``#0 first#1 second#``.

    Each match then includes its word offsets, which avoids a second search to locate it.
    """

    def to_indexed_regex(pattern: str) -> str:
        body = pattern.replace(" ", r"(?:#\d+ )").replace("_", "[^#]+")
        return rf"#\d+ (?:{body})(?=#)"

    records = [
        rule._asdict()
        | {
            "number": i,
            "regex": to_indexed_regex(rule.pattern),
            "confidence": CONFIDENCE[rule.priority],
        }
        for i, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(records)), _RULES_TYPE)


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches, sorted so that each follows any match that could subsume it."""
    keywords = " ".join(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    )
    indexed_words = F.transform(
        words, lambda word, i: F.concat(F.lit("#"), i, F.lit(" "), word)
    )
    indexed_text = F.concat_ws("", indexed_words, F.lit("#"))

    def parse_match(rule: Column, match: Column) -> Column:
        start = F.substring_index(F.substr(match, F.lit(2)), " ", 1).cast("int")
        end = (
            F.substring_index(F.substring_index(match, "#", -1), " ", 1).cast("int") + 1
        )
        return named(
            order=F.array(start, -end, -rule["priority"], rule["number"]),
            start=start,
            end=end,
            **{
                field: rule[field]
                for field in ("label", "priority", "confidence", "base")
            },
        )

    def apply_rule(rule: Column, text: Column) -> Column:
        raw_matches = F.regexp_extract_all(text, rule["regex"], 0)
        return F.transform(raw_matches, lambda match: parse_match(rule, match))

    def apply_candidate_rules(keyword_hits: Column) -> Column:
        candidates = F.filter(
            _build_rules_literal(rules),
            lambda rule: F.arrays_overlap(rule["keywords"], keyword_hits),
        )
        matches = let(
            indexed_text,
            lambda text: F.transform(candidates, lambda r: apply_rule(r, text)),
        )
        return F.when(
            F.size(keyword_hits) > 0, F.sort_array(F.flatten(matches))
        ).otherwise(F.array())

    return let(
        F.array_intersect(words, F.split(F.lit(keywords), " ")), apply_candidate_rules
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop matches contained in an earlier match of equal or higher priority.

    For each priority, the sweep tracks the maximum end offset seen at that priority or higher.
    """
    keep_flag = F.lit(b"\x01")
    drop_flag = F.lit(b"\x00")

    def update_state(state: Column, match: Column) -> Column:
        def update_max_end(end: Column, priority: Column) -> Column:
            return F.greatest(end, F.when(priority <= match["priority"], match["end"]))

        should_keep = match["end"] > state["reach"][match["priority"]]
        return named(
            reach=F.transform(state["reach"], update_max_end),
            flags=F.concat(
                state["flags"], F.when(should_keep, keep_flag).otherwise(drop_flag)
            ),
        )

    initial_state = named(
        reach=F.array_repeat(F.lit(0), len(Priority)), flags=F.lit(b"")
    )
    return let(
        F.aggregate(matches, initial_state, update_state)["flags"],
        lambda flags: F.filter(
            matches, lambda _, i: F.substr(flags, i + 1, F.lit(1)) == keep_flag
        ),
    )


def _summarise_matches(words: Column, matches: Column) -> Column:
    base_matches = F.filter(matches, lambda match: match["base"])

    def format_labels(labels: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))

    def to_detection(match: Column) -> Column:
        return named(
            **{field: match[field] for field in ("label", "start", "end", "confidence")}
        )

    def summarise(detections: Column) -> Column:
        return named(
            n_words=F.size(words).cast("long"),
            n_base=F.size(base_matches).cast("long"),
            first_word=F.array_min(base_matches["start"]).cast("long"),
            last_word=F.array_max(base_matches["start"]).cast("long"),
            base_labels=format_labels(base_matches["label"]),
            labels=format_labels(F.concat(base_matches["label"], detections["label"])),
            score=F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)),
            detections=detections,
        )

    return let(F.transform(_drop_subsumed_matches(matches), to_detection), summarise)


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences and rights statements that it mentions."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


BASE_PHRASES_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents),
places AS (
    SELECT row, place - 1 AS start,
           CASE WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
                ELSE CASE word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w
                     WHEN 'general public license' THEN 'gpl'
                     WHEN 'all rights reserved' THEN 'reserved' END END AS label
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY row ORDER BY place)),
found AS (
    SELECT row, count(*) AS n, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL GROUP BY row)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN found USING (row)
"""
