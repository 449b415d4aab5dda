"""Plain Python reference implementations of the export jobs, processing one file at a time."""

import re
from collections import Counter
from datetime import datetime
from fractions import Fraction
from typing import NamedTuple

from tests.support.tables import DAY_MS, read_rows
from tests.support.wire import Export, decode

STACKED_COLUMNS = (
    "card_id",
    "day_offset",
    "rating",
    "state",
    "duration",
    "elapsed_days",
    "elapsed_seconds",
    "review_th",
    "note_id",
    "deck_id",
    "parent_id",
    "preset_id",
)


class LandedFile(NamedTuple):
    path: str
    modified_at: datetime
    payload: bytes | None
    folder: str
    user_id: int | None
    export: Export | None

    @property
    def is_usable(self) -> bool:
        return (
            self.user_id is not None and self.export is not None and bool(self.payload)
        )

    @property
    def is_delivery(self) -> bool:
        return self.folder == "revlogs" or self.path.startswith("updates/")


def read_landed_files(data_dir: str) -> list[LandedFile]:
    """Read the files in a data directory's landing zone, oldest first."""
    files = []
    for path, modified_at, payload in read_rows(data_dir, "export_files"):
        folder, _, name = path.rpartition("/")
        name_match = re.fullmatch(r"([0-9]{1,18})\.revlog", name)
        user_id = int(name_match[1]) if name_match else None
        files.append(
            LandedFile(path, modified_at, payload, folder, user_id, decode(payload))
        )
    return sorted(files, key=lambda file: (file.modified_at, file.path.encode()))


def get_statuses(
    files: list[LandedFile], reject_duplicates: bool = True
) -> dict[str, str]:
    """Return each file's validation status, keyed by path."""
    file_counts = Counter((file.folder, file.user_id) for file in files)

    def get_status(file: LandedFile) -> str:
        conditions = {
            "ignored": not file.path.endswith(".revlog"),
            "bad_name": file.user_id is None,
            "duplicate_user": reject_duplicates
            and file_counts[file.folder, file.user_id] > 1,
            "unreadable": file.payload is None,
            "empty": file.payload == b"",
            "corrupt": file.export is None,
        }
        return next((status for status, is_met in conditions.items() if is_met), "ok")

    return {file.path: get_status(file) for file in files}


def get_rejections(
    files: list[LandedFile], reject_duplicates: bool
) -> list[tuple[str, str]]:
    """Return the path and status of each `.revlog` file that fails validation."""
    statuses = get_statuses(files, reject_duplicates).items()
    return [
        (path, status) for path, status in statuses if status not in ("ok", "ignored")
    ]


def build_expected_tables(export: Export) -> dict[str, list[dict]]:
    """Build the expected revlogs, cards and decks tables for one export."""
    return _build(export)[0]


def get_ids_in_code_order(export: Export) -> dict[str, list[int]]:
    """Return the raw IDs of each entity type, ordered by their encoded values."""
    return _build(export)[1]


def _build(export: Export) -> tuple[dict[str, list[dict]], dict[str, list[int]]]:
    valid_reviews = [
        r
        for r in export.revlogs
        if r.button_chosen and (r.review_kind, r.ease_factor) != (3, 0)
    ]

    def is_learning_start(i: int) -> bool:
        is_first = all(
            earlier.cid != valid_reviews[i].cid for earlier in valid_reviews[:i]
        )
        return valid_reviews[i].review_kind == 0 and (
            is_first or valid_reviews[i - 1].review_kind != 0
        )

    def get_day(i: int) -> int:
        return int(Fraction(valid_reviews[i].id - 1000 * export.next_day_at, DAY_MS))

    first_index_by_card = {
        review.cid: i for i, review in reversed(list(enumerate(valid_reviews)))
    }
    start_index_by_card = {
        cid: i
        for cid, i in first_index_by_card.items()
        if valid_reviews[i].review_kind == -1
    }
    start_index_by_card |= {
        review.cid: i for i, review in enumerate(valid_reviews) if is_learning_start(i)
    }
    retained_indices = [
        i
        for i, review in enumerate(valid_reviews)
        if i >= start_index_by_card.get(review.cid, len(valid_reviews))
    ]
    chronological_indices = sorted(retained_indices, key=lambda i: valid_reviews[i].id)
    first_day = min(map(get_day, retained_indices), default=0)

    cards, decks = export.cards, export.decks
    referenced_ids = {
        "card": [valid_reviews[i].cid for i in retained_indices]
        + [c.id for c in cards],
        "note": [c.note_id for c in cards],
        "deck": [c.deck_id for c in cards]
        + [d.id for d in decks]
        + [d.parent_id for d in decks],
        "preset": [d.preset_id for d in decks],
    }
    distinct_ids = {
        kind: list(dict.fromkeys(ids)) for kind, ids in referenced_ids.items()
    }
    encode_card, encode_note, encode_deck, encode_preset = (
        ids.index for ids in distinct_ids.values()
    )

    def build_revlog_row(i: int, prev_index: int) -> dict:
        review = valid_reviews[i]
        row = {"state": 0, "elapsed_days": -1, "elapsed_seconds": -1}
        if i != start_index_by_card[review.cid] and review.review_kind != -1:
            row["state"] = review.review_kind + 1
            row["elapsed_days"] = get_day(i) - get_day(prev_index)
            row["elapsed_seconds"] = int(
                Fraction(review.id - valid_reviews[prev_index].id, 1000)
            )
        return row | {
            "card_id": encode_card(review.cid),
            "day_offset": get_day(i) - first_day,
            "rating": review.button_chosen,
            "duration": review.taken_millis,
            "review_th": chronological_indices.index(i) + 1,
        }

    tables = {
        "revlogs": [
            build_revlog_row(i, prev_index)
            for i, prev_index in zip(retained_indices, [0, *retained_indices])
        ],
        "cards": [
            {
                "card_id": encode_card(c.id),
                "note_id": encode_note(c.note_id),
                "deck_id": encode_deck(c.deck_id),
            }
            for c in cards
        ],
        "decks": [
            {
                "deck_id": encode_deck(deck_id),
                "parent_id": encode_deck(parent_id),
                "preset_id": encode_preset(preset_id),
            }
            for deck_id, parent_id, preset_id in decks
        ],
    }
    return tables, distinct_ids


def partitions(
    files: list[LandedFile],
) -> dict[tuple[str, int], tuple[str, list[dict]]]:
    """Map each (table, user) partition to the path and rows of the last file with rows for it."""
    return {
        (table, file.user_id): (file.path, rows)
        for file in files
        if file.is_usable
        for table, rows in build_expected_tables(file.export).items()
        if rows
    }


def build_release_rows(files: list[LandedFile]) -> list[tuple]:
    """Flatten the output of `partitions` into rows matching the stacked release schema."""
    return [
        (*partition, *(row.get(column) for column in STACKED_COLUMNS))
        for partition, (_, rows) in partitions(files).items()
        for row in rows
    ]


def get_first_delivery(data_dir: str) -> list[LandedFile]:
    """Return the files accepted by the initial build."""
    files = [file for file in read_landed_files(data_dir) if file.folder == "revlogs"]
    statuses = get_statuses(files)
    return [file for file in files if statuses[file.path] == "ok"]


def get_deliveries(data_dir: str) -> list[LandedFile]:
    """Return the input files for a merge, oldest first."""
    return [file for file in read_landed_files(data_dir) if file.is_delivery]
