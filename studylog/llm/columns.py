"""Text column expressions, and helpers that evaluate an expensive expression only once."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same name.

    The struct passes through a generator, which prevents the optimiser from inlining its expression
    into each field and every downstream filter.
    """
    temp_col = temp_column_name()
    struct_df = rows.withColumn(temp_col, F.explode_outer(F.array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def named(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty text produces one empty line."""
    return F.split(text, "\n")


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible over trillions of values."""
    return named(high=F.xxhash64(F.lit(1), value), low=F.xxhash64(F.lit(2), value))
