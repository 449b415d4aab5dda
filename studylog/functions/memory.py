"""The exponential forgetting curve and other column expressions shared by the models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Memory stability is the number of days until recall probability falls to this level.
RECALL_AT_STABILITY = 0.9
DECAY_AT_STABILITY = -math.log(RECALL_AT_STABILITY)

# Bounds in days: about two hours to 100 years.
STABILITY_RANGE = (0.1, 36_500.0)


def recall_probability(elapsed_ratio: Column) -> Column:
    """Return the recall probability, given the ratio of elapsed time to memory stability."""
    return F.pow(F.lit(RECALL_AT_STABILITY), elapsed_ratio)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given inclusive bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
