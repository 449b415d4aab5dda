"""Tests for line-level deduplication across documents."""

import hashlib
from collections import Counter

from studylog.llm.line_dedup import (
    DEDUPLICATED_LINES_SQL,
    dedup_lines,
    build_keep_bitmaps,
    line_dedup_query,
)
from tests.llm.support import (
    assert_matches_sql,
    assert_rows,
    collect_by_id,
    make_documents_df,
    physical_plan,
    read_stored_rows,
)


def brute_force(rows):
    lines = {row: (row[1] or "").encode().split(b"\n") for row in rows}
    keys = (
        {line.strip().lower() for line in doc_lines} - {b""}
        for doc_lines in lines.values()
    )
    n_docs = Counter(key for doc_keys in keys for key in doc_keys)
    for row in rows:
        kept_lines = [line for line in lines[row] if n_docs[line.strip().lower()] < 10]
        digest = hashlib.sha256(b"\n".join(kept_lines)).hexdigest()
        yield row[0], len(lines[row]), len(lines[row]) - len(kept_lines), digest


def test_query_matches_sql_and_brute_force(spark, corpus_dir):
    result = line_dedup_query(spark, corpus_dir)
    assert_matches_sql(result, DEDUPLICATED_LINES_SQL, corpus_dir)
    digests = result.select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert_rows(digests, brute_force(read_stored_rows(corpus_dir)))
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_drops_lines_whose_key_appears_in_ten_documents(spark):
    texts = [f"own {n}\nnine\nnine\n\n Ten\t\nÉté" for n in range(9)] + ["TEN\r\nété\n"]
    result = collect_by_id(
        dedup_lines(make_documents_df(spark, [*texts, (0, texts[0])]))
    )
    assert result[0].text == "own 0\nnine\nnine\n\nÉté"
    assert (result[9].text, result[9].n_lines, result[9].n_dropped) == ("été\n", 3, 1)


def test_keep_first_retains_first_occurrence_when_key_spans_many_ranges(spark):
    docs = make_documents_df(
        spark, [(n, f"own {n}\nhot\nhot") for n in range(400, 0, -1)]
    )
    result = collect_by_id(dedup_lines(docs, min_documents=1, keep_first=True))
    assert result.pop(1).text == "own 1\nhot"
    assert all(row.text == f"own {n}" for n, row in result.items())


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    lines = [f"line {n}" for n in range(1_000)]
    for position in (0, 63, 64, 705):
        lines[position] = "shared"
    docs = make_documents_df(spark, ["\n".join(lines), "shared", "untouched"])
    bitmaps = {
        row.doc.id: row.keep_bitmap
        for row in build_keep_bitmaps(docs, min_documents=2).collect()
    }
    assert bitmaps == {0: [(0, 2**63 - 2), (0, ~1), (9, ~2)], 1: [(0, ~1)]}
    result = collect_by_id(dedup_lines(docs, min_documents=2))
    assert result[0].text == "\n".join(line for line in lines if line != "shared")
    assert (result[0].n_dropped, result[1].text, result[2].text) == (4, "", "untouched")


def test_ignores_keys_shorter_than_min_length(spark):
    result = collect_by_id(
        dedup_lines(
            make_documents_df(spark, ["ab\nabc", "ab\nabc "]),
            min_documents=2,
            min_length=3,
        )
    )
    assert [result[n].text for n in (0, 1)] == ["ab", "ab"]
