"""The review view: numbered reviews enriched with card and deck attributes.

Left joins preserve every review. A deleted card yields four null attributes and a missing deck
yields two, while duplicate card or deck keys fan out the matching reviews.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylog.operators.measures import position
from studylog.operators.windows import Windows, plan_windows
from studylog.schemas import (
    ATTRIBUTE_COLUMNS,
    CARD_KEY,
    DECK_KEY,
    REVLOG_COLUMNS,
    USER_KEY,
)


def number_reviews(revlogs: DataFrame, windows: Windows | None = None) -> DataFrame:
    """Replace ``row_pos``, which may have gaps, with ``review_th``, a 1-based per-user row number."""
    if "review_th" in revlogs.columns:
        return revlogs
    windows = windows or plan_windows(revlogs, USER_KEY)
    numbered_df = windows.add(revlogs, USER_KEY, ["row_pos"], review_th=position())
    return numbered_df.select("user_id", *REVLOG_COLUMNS, "review_th")


def first_reviews(revlogs: DataFrame, limit: int) -> DataFrame:
    """Return each user's first ``limit`` reviews, numbered. Tasks drop the rest before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*USER_KEY).orderBy("row_pos"))
    return (
        revlogs.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .select(
            "user_id", *REVLOG_COLUMNS, F.col("place").cast("long").alias("review_th")
        )
    )


def card_attributes(cards: DataFrame, decks: DataFrame) -> DataFrame:
    """Enrich cards with their deck's parent and preset.

    Joining the small tables first shuffles the reviews once instead of twice, and avoids the skew
    that reviews of deleted cards would cause on a null deck join key.
    """
    return cards.join(decks, list(DECK_KEY), "left")


def attach_attributes(reviews: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join card attributes onto reviews, from either the cards table or `card_attributes`."""
    attribute_cols = [name for name in ATTRIBUTE_COLUMNS if name in attributes.columns]
    return reviews.join(attributes, list(CARD_KEY), "left").select(
        *reviews.columns, *attribute_cols
    )


def review_view(
    revlogs: DataFrame,
    cards: DataFrame,
    decks: DataFrame,
    windows: Windows | None = None,
) -> DataFrame:
    """Build the review view for all users in the tables, adding ``review_th`` if it is missing."""
    return attach_attributes(
        number_reviews(revlogs, windows), card_attributes(cards, decks)
    )
