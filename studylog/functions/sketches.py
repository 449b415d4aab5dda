"""Mergeable, bounded-size sketches for approximate distinct counts and quantiles."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog with 2**14 registers: 16 kB per sketch, and a standard error of 0.8%.
_LOG2_REGISTERS = 14

# A KLL sketch with this k uses about 400 kB and has a rank error of 0.02%.
_QUANTILE_WIDTH = 16_384


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate: build a HyperLogLog sketch of an integer column's distinct values."""
    return F.hll_sketch_agg(value, _LOG2_REGISTERS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(sketch)


def estimate_quantiles(value: Column | str, probabilities: Iterable[float]) -> Column:
    """Aggregate: return approximate quantiles (observed values), or null if there are no values."""
    sketch = F.kll_sketch_agg_bigint(value, _QUANTILE_WIDTH)
    return F.when(
        F.count(value) > 0,
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(probabilities))),
    )
