"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

_SYLLABLES = "ba ko mi ten ru sal ve no dri pu fen la zo qui har wem".split()


def words(seed, count):
    """Generate synthetic words, varied enough to avoid accidental n-gram overlap between lists."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(seed, count))


def make_documents_df(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_by_id(rows):
    return {row.doc_id: row for row in rows.collect()}


def make_edge_case_documents():
    """Build rows covering nulls, empty and very long texts, and duplicate IDs, texts and rows."""
    footer = "Back to the top of this page"
    rows = [(n, f"{make_text(n, 70)}\n{footer}", "en", "big") for n in range(1, 31)]
    rows += [
        (n, f"{'!! '.join(words(n, 60)).upper()}", "en", "junk") for n in range(31, 46)
    ]
    rows += [
        (None, make_text("no id", 60), "en", "big"),
        (None, f"  {footer.upper()}\t\r\n{make_text('no id either', 60)}", None, None),
        (None, None, None, None),
        (50, None, "en", "big"),
        (51, "", "de", "big"),
        (52, " \n\t\n", None, None),
        (53, "12345 --- 678", "de", None),
        (54, "word", "en", "small"),
        (
            55,
            "İstanbul ΟΔΟΣ Straße 中文 😀 é  x\x00y it's we'll <|endoftext|>",
            "de",
            "small",
        ),
        (
            56,
            "\n".join(make_text(f"long {n}", 12) for n in range(5_000)),
            "en",
            "small",
        ),
        (57, "la " * 30_000, "de", "small"),
        (58, "x" * 20_000, "de", "small"),
        (
            59,
            f"{make_text('leak', 30)} {make_text('item', 30)} CC BY-SA 4.0",
            "en",
            "small",
        ),
        (2**63 - 1, make_text("largest", 80), "en", "small"),
        (-(2**63), make_text("largest", 80), "en", "small"),
        (1, make_text("same id", 70), "en", "big"),
        rows[1],
        rows[1],
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def write_corpus(corpus_dir, documents=(), labels=(), benchmark=()):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_stored_rows(corpus_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(actual_df, expected):
    assert Counter(map(tuple, actual_df.collect())) == Counter(map(tuple, expected))


def assert_matches_sql(actual_df, sql, corpus_dir):
    """Assert that the DataFrame matches a DuckDB query on the columns the query selects."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        assert_rows(actual_df.select(*expected.columns), expected.fetchall())


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
