"""Remove boilerplate lines shared by many documents, such as menus, footers and notices.

Lines are hashed, then range-partitioned and sorted by hash, document and position. This avoids
skew: a line found in a third of all documents is spread across many partitions. A compressed bitmap
of the lines to keep is joined back to each document. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.llm.columns import (
    WHITE_SPACE,
    fingerprint,
    let,
    lower_ascii,
    named,
    split_lines,
    with_struct_fields,
)
from studylog.llm.corpus import (
    attach,
    document_key,
    read_documents,
    run_staged_job,
    text_or_empty,
)
from studylog.scratch import IterationStore
from studylog.session import num_partitions_for_shuffle

_WORD_BITS = 64
_ALL_KEPT = -1


def dedup_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A line is
    dropped if its key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. With ``keep_first``, the first occurrence by document id and
    position is kept.

    A null or empty text counts as one empty line and is returned as an empty string, as is a text
    whose lines are all dropped. Duplicate rows count as one document, and each key counts once per
    document. Texts are not truncated.
    """
    bitmaps = build_keep_bitmaps(
        docs, min_documents=min_documents, min_length=min_length, keep_first=keep_first
    )
    return apply_bitmaps(docs, bitmaps)


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc`` and ``keep_bitmap`` for each document that `dedup_lines` drops lines from.

    A bitmap has one bit per line, packed into 64-bit words and run-length encoded by word. Each
    entry represents ``fill`` words of kept lines followed by the literal word ``bits``. Lines after
    the last entry are kept.
    """

    def compute() -> DataFrame:
        store = IterationStore()
        # Materialise the hashes first, since sampling the range boundaries takes an extra pass.
        hashed = store.stage(_hash_lines(docs, min_length))
        partitioned = store.stage(
            _assign_ranges(hashed, num_partitions_for_shuffle(docs))
        )
        duplicates = partitioned.join(
            _find_frequent_runs(partitioned, min_documents), ["key", "range"]
        )
        if keep_first:
            duplicates = duplicates.filter(
                F.struct("doc", "position") != F.col("first_place")
            )
        return _encode_bitmaps(duplicates)

    return run_staged_job(docs, compute)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``keep_bitmap`` to each document and keep only the lines whose bits are set.

    Documents with no dropped lines have a null bitmap and bypass the join.
    """
    bitmap = F.col("keep_bitmap")

    def filter_lines(lines: Column) -> Column:
        kept_lines = let(
            _decode_bitmap(bitmap),
            lambda words: F.filter(lines, lambda _, i: _is_bit_set(words, i)),
        )
        return named(
            text=F.when(bitmap.isNull(), text_or_empty()).otherwise(
                F.concat_ws("\n", kept_lines)
            ),
            n_lines=F.size(lines).cast("long"),
            n_dropped=F.coalesce(_count_unset_bits(bitmap), F.lit(0)).cast("long"),
        )

    return with_struct_fields(
        attach(docs, bitmaps, sparse=True),
        let(split_lines(text_or_empty()), filter_lines),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    lines = texts.select(
        "doc", F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    keys = trimmed.filter(F.length("line") >= min_length).withColumn(
        "key", lower_ascii(F.col("line"))
    )
    return keys.select(fingerprint(F.col("key")).alias("key"), "doc", "position")


def _assign_ranges(hashed: DataFrame, n_partitions: int) -> DataFrame:
    """Add the range partition id as ``range`` and flag each key's first occurrence per document."""
    key_doc_window = Window.partitionBy("key", "doc").orderBy("position")
    return hashed.repartitionByRange(n_partitions, "key", "doc").withColumns(
        {
            "is_first": F.row_number().over(key_doc_window) == 1,
            "range": F.spark_partition_id(),
        }
    )


def _find_frequent_runs(partitioned: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per frequent key and range partition, so even hot keys have few rows."""
    runs = (
        partitioned.filter("is_first")
        .groupBy("key", "range")
        .agg(
            F.count("*").alias("n_docs"),
            F.min(F.struct("doc", "position")).alias("first_place"),
        )
    )
    key_window = Window.partitionBy("key")
    totals = {
        "n_docs": F.sum("n_docs").over(key_window),
        "first_place": F.min("first_place").over(key_window),
    }
    return runs.withColumns(totals).filter(F.col("n_docs") >= min_documents)


def _encode_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    """Aggregate the positions of dropped lines into one bitmap per document."""
    words = dropped_lines.groupBy(
        "doc", F.expr(f"int(position div {_WORD_BITS})").alias("index")
    ).agg(F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("bits"))
    sorted_words = words.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("index", "bits"))).alias("words")
    )

    def encode_entry(word: Column, i: Column) -> Column:
        previous_index = F.coalesce(F.get("words", i - 1)["index"], F.lit(-1))
        return named(fill=word["index"] - previous_index - 1, bits=word["bits"])

    return sorted_words.select(
        "doc", F.transform("words", encode_entry).alias("keep_bitmap")
    )


def _decode_bitmap(bitmap: Column) -> Column:
    """Expand a run-length encoded bitmap into an array of 64-bit words."""

    def decode_entry(entry: Column) -> Column:
        fill_words = F.array_repeat(F.lit(_ALL_KEPT).cast("long"), entry["fill"])
        return F.concat(fill_words, F.array(entry["bits"]))

    return F.flatten(F.transform(bitmap, decode_entry))


def _is_bit_set(words: Column, position: Column) -> Column:
    word = F.coalesce(
        F.get(words, (position / _WORD_BITS).cast("int")), F.lit(_ALL_KEPT)
    )
    return F.bit_get(word, position % _WORD_BITS) == 1


def _count_unset_bits(bitmap: Column) -> Column:
    return F.aggregate(
        bitmap,
        F.lit(0),
        lambda acc, entry: acc + _WORD_BITS - F.bit_count(entry["bits"]),
    )


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and return the SHA-256 of each cleaned text."""
    cleaned = dedup_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS row, doc_id, text FROM documents),
lines AS (
    SELECT row, doc_id, md5(text) AS text_hash, unnest(parts) AS line,
           generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM docs)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
verdicts AS (
    SELECT key, key <> '' AND count(DISTINCT (doc_id, text_hash)) >= 10 AS dropped
    FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM keyed JOIN verdicts USING (key) GROUP BY row, doc_id
"""
