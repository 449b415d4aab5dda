"""Builders for small test datasets. All data is synthetic, including the corrupt files."""

import random
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from studylog.schemas import FLAT_TABLE_SCHEMAS
from tests.support.wire import Card, DeckWithPreset, Export, Review, encode

ROLLOVER = 1_700_000_000
DAY_MS = 86_400_000
MAX_UINT32 = 4_294_967_295
INT64_USER = 5_000_000_000_123
HOT_USER = 42


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write every flat table to ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in FLAT_TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named flat table's schema."""
    schema = to_arrow_schema(FLAT_TABLE_SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a flat table as tuples without using Spark."""
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=FLAT_TABLE_SCHEMAS[name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def day(offset: int) -> datetime:
    """Return a file modification time ``offset`` days after 2024-01-01 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def raw_rows(exports: dict[int, Export], spacing: int = 1) -> dict[str, list[tuple]]:
    """Flatten per-user exports into rows for the three raw tables."""

    def iter_rows(field_name: str):
        for user_id, export in exports.items():
            for index, entry in enumerate(getattr(export, field_name)):
                rollover = [export.next_day_at] if field_name == "revlogs" else []
                yield (user_id, index * spacing, *entry, *rollover)

    field_by_table = {
        "raw_reviews": "revlogs",
        "raw_cards": "cards",
        "raw_decks": "decks",
    }
    return {
        table: list(iter_rows(field_name))
        for table, field_name in field_by_table.items()
    }


def make_edge_case_export(rng: random.Random, n_reviews: int) -> Export:
    """Generate an unsorted export with duplicates, boundary times, unknown codes and a hot card."""
    n_cards = n_reviews // 6 + 2
    reviews = []
    for _ in range(n_reviews):
        offset_ms = rng.choice([0, 1, -1, 1_800_000, 3_600_001, rng.randrange(DAY_MS)])
        timestamp_ms = ROLLOVER * 1000 + rng.randint(-45, 2) * DAY_MS + offset_ms
        review = Review(
            id=timestamp_ms if rng.random() < 0.97 else rng.choice([-1, 0, 86_399_999]),
            cid=rng.choice(
                [0, reviews[-1].cid if reviews else 0, rng.randrange(n_cards)]
            ),
            usn=rng.choice([-1, 7]),
            button_chosen=rng.choice([0, 1, 1, 2, 3, 3, 3, 4, 5]),
            new_interval=rng.choice([-(2**31), -600, 0, 1, 20, 21, 2**31 - 1]),
            last_interval=rng.choice([-600, 0, 1, 2, 20, 21]),
            ease_factor=rng.choice([0, 1300, 2500]),
            taken_millis=rng.choice([0, MAX_UINT32, rng.randrange(60_000)]),
            review_kind=rng.choice([0, 0, 1, 1, 1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 6, -1]),
        )
        if review.cid == 0 and len(reviews) > 30:
            review = review._replace(review_kind=review.review_kind or 1)
        reviews.append(
            rng.choice(reviews[-9:]) if reviews and rng.random() < 0.08 else review
        )
    cards = [
        Card(
            rng.randrange(n_cards + 3),
            rng.choice([0, rng.randrange(n_cards)]),
            rng.randrange(6),
        )
        for _ in range(n_cards)
    ]
    decks = [
        DeckWithPreset(*(rng.randrange(n) for n in (30, 34, 3)))
        for _ in range(n_cards // 2)
    ]
    return Export(reviews, cards, decks, rng.choice([0, ROLLOVER, ROLLOVER, ROLLOVER]))


def make_edge_case_files(rng: random.Random) -> list[tuple]:
    """Generate landing area rows with every kind of invalid file and out-of-order updates."""
    large, medium, small = (make_edge_case_export(rng, size) for size in (200, 30, 12))
    without_learning = large._replace(
        revlogs=[r for r in large.revlogs if r.review_kind], decks=[]
    )
    unknown_fields = b"\x78\x05\x82\x01\x02hi\x8d\x01\x00\x00\x00\x00"
    return [
        ("revlogs/1.revlog", day(5), encode(large)),
        ("revlogs/002.revlog", day(5), unknown_fields + encode(medium)),
        (f"revlogs/{INT64_USER}.revlog", day(5), encode(small)),
        ("revlogs/3.revlog", day(5), encode(large)[:-9]),
        ("revlogs/4.revlog", day(5), None),
        ("revlogs/5.revlog", day(5), b""),
        ("revlogs/6.revlog", day(5), encode(Export([], small.cards, [], 0))),
        ("revlogs/7.revlog", day(5), encode(medium)),
        ("revlogs/007.revlog", day(5), encode(small)),
        ("revlogs/8.revlog", day(5), encode(small)),
        ("revlogs/08.revlog", day(6), b""),
        ("revlogs/9.revlog", day(5), encode(small)),
        ("revlogs/09.revlog", day(6), None),
        ("revlogs/10.revlog", day(5), b"\xff\xd8 no export"),
        ("revlogs/._1.revlog", day(5), b"\x00\x05"),
        ("revlogs/ 11.revlog", day(5), encode(small)),
        ("revlogs/١٢.revlog", day(5), encode(small)),
        ("revlogs/1234567890123456789.revlog", day(5), encode(small)),
        ("revlogs/12.REVLOG", day(5), encode(small)),
        ("revlogs/13.revlog\n", day(5), encode(small)),
        ("revlogs/old/1.revlog", day(9), encode(small)),
        ("14.revlog", day(5), encode(small)),
        ("updates/a/1.revlog", day(7), encode(without_learning)),
        ("updates/b/1.revlog", day(6), encode(medium)),
        ("updates/c/1.revlog", day(8), encode(Export([], [], [], ROLLOVER))),
        ("updates/d/1.revlog", day(8), encode(Export([], [], [], ROLLOVER))),
        ("updates/a/2.revlog", day(4), encode(large)),
        ("updates/a/deeper/3.revlog", day(7), encode(medium)),
        ("updates/b/3.revlog", day(7), encode(medium)),
        ("updates/6.revlog", day(9), b"\x0a\x7f"),
    ]


def make_edge_case_revlogs(
    rng: random.Random, user_id: int, n_rows: int
) -> list[tuple]:
    """Generate published reviews with position gaps, unsorted days, unknown codes and card skew."""
    positions = accumulate(rng.choice([1, 1, 2, 10**9]) for _ in range(n_rows))
    day_offsets = accumulate(
        rng.choice([0, 0, 0, 1, 1, 2, 7, 30, -1]) for _ in range(n_rows)
    )
    return [
        (
            user_id,
            row_pos,
            rng.choice([0, rng.randrange(n_rows // 8 + 2)]),
            day_offset,
            rng.choice([0, 1, 1, 2, 3, 3, 3, 4, 5]),
            rng.choice([0, 0, 1, 2, 2, 2, 3, 4, 7]),
            rng.choice([0, MAX_UINT32, *(rng.randrange(30_000) for _ in range(6))]),
            rng.choice([-5, -1, 0, 1, 2, 3, 7, 8, 20, 21, 20_000]),
            rng.choice([-1, -70, 0, rng.randrange(10**6)]),
        )
        for row_pos, day_offset in zip(positions, day_offsets)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all flat tables with realistic data quality issues, skewed toward one user."""
    rng = random.Random(seed)
    sizes = {HOT_USER: 600, INT64_USER: 120, 1: 35, 2: 25, 3: 1}
    exports = {
        user_id: make_edge_case_export(rng, size) for user_id, size in sizes.items()
    }
    exports[4] = Export([Review(id=5, cid=1)], [], [], ROLLOVER)
    exports[5] = Export(
        [Review(id=5, cid=1, button_chosen=3, review_kind=1)], [Card(1)], [], 0
    )
    exports[6] = Export([], [], [DeckWithPreset(1, 0, 1)], ROLLOVER)

    revlogs = [
        row
        for user_id, n in {**sizes, 5: 22}.items()
        for row in make_edge_case_revlogs(rng, user_id, n)
    ]
    revlogs.append((11, 0, 0, 0, 3, 0, 900, -1, -1))
    cards = [
        (
            user_id,
            rng.randrange(n // 8 + 3),
            rng.randrange(n // 16 + 2),
            rng.randrange(n // 12 + 3),
        )
        for user_id, n in {**sizes, 4: 16, 7: 16}.items()
        for _ in range(n // 8)
    ]
    decks = [
        (user_id, rng.randrange(12), rng.randrange(15), rng.randrange(3))
        for user_id in (INT64_USER, 1, 6, 8)
        for _ in range(12)
    ]
    chain = [(HOT_USER, deck_id, deck_id - 1, deck_id % 3) for deck_id in range(40)]
    cycles = [
        (HOT_USER, *edge, 0)
        for edge in [(41, 42), (42, 43), (43, 41), (44, 43), (45, 45)]
    ]
    names = ["revlogs", " Cards ", "DECKS", None, "", "notes", "\tcards"]
    user_ids = [HOT_USER, INT64_USER, 1, 2, 7, 8, 999, None]

    tables = {
        **raw_rows(exports, spacing=3),
        "export_files": make_edge_case_files(rng),
        "pub_revlogs": revlogs,
        "pub_cards": cards + cards[:6],
        "pub_decks": decks + chain + chain[:3] + cycles,
        "subset_requests": [
            (n // 3, rng.choice(names), rng.choice(user_ids)) for n in range(30)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
