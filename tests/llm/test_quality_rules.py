"""Tests for per-document quality signals and per-host boilerplate removal."""

import re
from collections import Counter

from studylog.llm.quality_rules import (
    QUALITY_VERDICTS_SQL,
    QualityThresholds,
    apply_quality_rules,
    quality_rules_query,
)
from tests.llm.support import (
    assert_matches_sql,
    assert_rows,
    collect_by_id,
    make_documents_df,
    physical_plan,
    make_text,
    read_stored_rows,
)

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text)


def brute_force(rows):
    def normalize(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    lines = {row: list(filter(split_words, (row[1] or "").split("\n"))) for row in rows}
    host_sizes = Counter(host for *_, host in lines)
    n_docs = Counter(
        (row[2], key) for row in lines for key in set(map(normalize, lines[row]))
    )
    for row in rows:
        doc_id, text, host = row
        words = split_words(text or "")
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        threshold = max(10, 0.001 * host_sizes[host])
        cleaned_text = " ".join(
            line for line in lines[row] if n_docs[host, normalize(line)] <= threshold
        )
        yield (
            *(doc_id, len(words), len("".join(words))),
            sum(character in "#*$%&|<>" for character in text or ""),
            len(lines[row]) - len(set(lines[row])),
            *(
                len(repeated_positions),
                failed,
                not failed and 2 * len(split_words(cleaned_text)) >= len(words),
            ),
        )


def run_quality_rules(spark, rows, **thresholds):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return collect_by_id(apply_quality_rules(docs, QualityThresholds(**thresholds)))


def test_query_matches_sql_and_brute_force(spark, corpus_dir):
    result = quality_rules_query(spark, corpus_dir)
    assert_matches_sql(result, QUALITY_VERDICTS_SQL, corpus_dir)
    rows = read_stored_rows(corpus_dir, columns=("doc_id", "text", "source"))
    assert_rows(
        result.select("doc_id", *SIGNALS, "base_failed", "kept"), brute_force(rows)
    )
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_signals_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a a a",
        "é😀 #1\x0b<b>",
        "x\n \nx\n \nx \nx",
        None,
    ]
    result = run_quality_rules(spark, [(n, text, "h") for n, text in enumerate(texts)])
    signals = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for _, row in sorted(result.items())
    ]
    assert signals == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (3, 7, 3, 0, 0),
        (4, 4, 0, 2, 4),
        (0, 0, 0, 0, 0),
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repeated_text = f"{make_text('run', 15)} {make_text('run', 15)}"
    texts = [
        make_text(0, 49),
        make_text(1, 50),
        f"{repeated_text} {make_text(2, 30)}",
        f"{repeated_text} {make_text(3, 29)}",
    ]
    result = run_quality_rules(spark, [(n, text, "h") for n, text in enumerate(texts)])
    assert [result[n].base_failed for n in range(4)] == [True, False, False, True]
    assert [result[n].kept for n in range(4)] == [False, True, True, False]


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    menu = make_text("menu", 58)
    rows = [
        (0, f"{menu} page 1\n{make_text(0, 60)}", "a"),
        (1, f"{make_text(1, 59)}\n\n {menu.upper()}\tPAGE 22 ", "a"),
        (2, f"{menu} page 3", "a"),
        (3, f"{menu} page 4", "b"),
        (4, f"{menu} page 4\n{menu} page 4\n{make_text(4, 200)}", "b"),
        (4, f"{menu} page 4\n{menu} page 4\n{make_text(4, 200)}", "b"),
    ]
    result = run_quality_rules(spark, rows, max_line_documents=2)
    assert [result[n].removed_lines for n in range(5)] == [[0], [2], [0], [], []]
    assert [result[n].kept for n in range(5)] == [True, False, False, True, True]
    assert [result[n].text for n in range(3)] == [
        make_text(0, 60),
        f"{make_text(1, 59)}\n",
        "",
    ]


def test_boilerplate_threshold_scales_with_host_size(spark):
    rows = [
        (n, f"{make_text(n, 5)}\n{'rare' if n < 4 else 'common'}", None)
        for n in range(40)
    ]
    result = run_quality_rules(spark, rows, max_line_documents=2, max_line_share=0.1)
    assert [n for n, row in sorted(result.items()) if row.removed_lines] == list(
        range(4, 40)
    )


def test_table_without_hosts_is_treated_as_single_host(spark):
    result = collect_by_id(
        apply_quality_rules(
            make_documents_df(spark, [f"{make_text(n, 5)}\nmenu" for n in range(11)])
        )
    )
    assert all(row.text == make_text(n, 5) for n, row in result.items())
