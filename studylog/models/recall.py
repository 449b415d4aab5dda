"""Models that predict the outcome of a recall test: a review after a gap of at least one day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog.functions.arithmetic import indicator, share
from studylog.functions.memory import (
    DECAY_AT_STABILITY,
    STABILITY_RANGE,
    clamp,
    sigmoid,
)
from studylog.functions.reviews import is_recalled, is_recall_test
from studylog.models.history import with_card_history, with_holdout
from studylog.models.logistic import INTERCEPT, fit_logistic
from studylog.operators.stacking import create_small_df
from studylog.operators.windows import Windows, plan_windows
from studylog.schemas import CARD_KEY, USER_KEY
from studylog.scratch import stage
from studylog.sources.tables import read_table

CALIBRATION_BINS = 20
FORECAST_RANGE = (0.001, 0.999)

_BISECTION_STEPS = 56

# Pseudo-counts added for every user to smooth the pass rate of short histories.
_PRIOR_PASSES, _PRIOR_LAPSES = 8, 2

# Round the weights so that predictions do not depend on task completion order.
_WEIGHT_DECIMALS = 3


def fit_forgetting_curves(revlogs: DataFrame, key: str = "user_id") -> DataFrame:
    """Fit each user's maximum-likelihood stability S, where P(pass) = 0.9 ** (gap / S).

    The likelihood depends only on the total gap of the passed tests and the lapse count per gap in
    days, so each user aggregates to an array whose size is bounded by the date range. The
    likelihood's derivative changes sign once, and bisection finds that root. Set ``key`` to group
    by a column other than the user.
    """
    lapse_gap = F.when(~is_recalled(), F.col("elapsed_days")).alias("gap")
    is_passed = F.col("gap").isNull()
    group_stats = (
        revlogs.filter(is_recall_test())
        .groupBy(key, lapse_gap)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("elapsed_days").cast("double")).alias("days"),
        )
        .groupBy(key)
        .agg(
            F.sum("n").alias("n_tests"),
            F.sum(F.when(is_passed, F.col("n")).otherwise(0)).alias("n_passed"),
            F.sum(F.when(is_passed, F.col("days")).otherwise(0)).alias("passed_days"),
            F.collect_list(F.when(~is_passed, F.struct("gap", "days"))).alias("lapses"),
        )
    )
    stability = clamp(F.exp(_estimate_log_stability()), *STABILITY_RANGE)
    return group_stats.select(
        key, "n_tests", "n_passed", stability.alias("stability_days")
    )


def _estimate_log_stability() -> Column:
    """Find log stability by bisection over [-16, 16], which covers the whole stability range."""

    def bisect_step(estimate: Column, step: Column) -> Column:
        decay = DECAY_AT_STABILITY / F.exp(estimate)
        lapse_term = F.aggregate(
            "lapses",
            F.lit(0.0),
            lambda acc, x: acc + x["days"] / F.expm1(decay * x["gap"]),
        )
        return estimate + F.when(lapse_term < F.col("passed_days"), step).otherwise(
            -step
        )

    steps = F.transform(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), lambda n: 16 / F.pow(2, n)
    )
    return F.aggregate(steps, F.lit(0.0), bisect_step)


def fit_forgetting_curves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's memory stability: the days until recall falls to 90%."""
    return fit_forgetting_curves(read_table(spark, data_dir, "pub_revlogs"))


def card_features() -> dict[str, Column]:
    """Return the recall model's feature expressions. Requires the `with_card_history` columns."""
    return {
        "log_gap": F.log("elapsed_days"),
        "log_passes": F.log1p("passes"),
        "log_fails": F.log1p("fails"),
    }


def fit_recall_model(revlogs: DataFrame) -> DataFrame:
    """Fit log-odds weights for a recall test's gap and its card's earlier pass and fail counts.

    Runs one ridge logistic regression over all users. Returns no rows unless both outcomes occur.
    """
    tests = with_card_history(revlogs, plan_windows(revlogs, CARD_KEY)).filter(
        is_recall_test()
    )
    weights, n_tests = fit_logistic(tests, card_features(), is_recalled())
    terms = [(term, weight, n_tests) for term, weight in (weights or {}).items()]
    schema = StructType.fromDDL("term string, weight double, n_tests long")
    return create_small_df(revlogs.sparkSession, schema, terms)


def fit_recall_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the review gap and card history on recall across all users."""
    return fit_recall_model(read_table(spark, data_dir, "pub_revlogs"))


def predict_recall(revlogs: DataFrame) -> DataFrame:
    """Predict the last 20% of each user's recall tests with a model trained on the earlier ones.

    Features cover the test's gap, its card's history and the user's pass rate so far. They exclude
    the test's own outcome and all later data to avoid leakage.
    """

    def prepare_recall_tests(reviews: DataFrame, windows: Windows) -> DataFrame:
        tests = windows.settle(
            with_card_history(reviews, windows).filter(is_recall_test())
        )
        return with_holdout(tests, windows, user_passes=indicator(is_recalled()))

    user_lapses = F.col("n_earlier") - F.col("user_passes")
    user_odds = (F.col("user_passes") + _PRIOR_PASSES) / (user_lapses + _PRIOR_LAPSES)
    features = {
        **card_features(),
        "log_tests_passed": F.log1p("tests_passed"),
        "log_proven_days": F.log1p("proven_days"),
        "user_log_odds": F.rint(F.log(user_odds) * 10) / 10,
    }
    tests = stage(
        plan_windows(revlogs, USER_KEY)
        .chain(revlogs, prepare_recall_tests)
        .withColumns({**features, "passed": is_recalled()})
        .select("user_id", "row_pos", "card_id", "passed", "held_out", *features)
    )
    train_df = tests.filter(~F.col("held_out"))
    feature_columns = {name: F.col(name) for name in features}
    weights, _ = fit_logistic(
        train_df, feature_columns, F.col("passed"), tolerance=1e-6
    )
    if weights is None:
        log_odds = F.col("user_log_odds")
    else:
        weights = {
            name: round(weight, _WEIGHT_DECIMALS) for name, weight in weights.items()
        }
        log_odds = weights[INTERCEPT] + sum(
            weights[name] * F.col(name) for name in features
        )
    p_recall = clamp(sigmoid(log_odds), *FORECAST_RANGE).alias("p_recall")
    return tests.filter("held_out").select(
        "user_id", "row_pos", "card_id", "passed", p_recall
    )


def predict_recall_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pass probability of each user's latest recall tests from the earlier ones."""
    return predict_recall(read_table(spark, data_dir, "pub_revlogs"))


def recall_calibration(
    predictions: DataFrame, n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare `predict_recall` output with observed outcomes in equal-width probability bins.

    Predictions are well calibrated for scheduling where ``mean_forecast`` is near ``retention``.
    """
    p_recall = F.col("p_recall")
    passed = F.col("passed")
    return predictions.groupBy(F.floor(p_recall * n_bins).alias("bin_no")).agg(
        F.count("*").alias("n_tests"),
        F.avg(p_recall).alias("mean_forecast"),
        share(passed).alias("retention"),
        F.avg(-F.log(F.when(passed, p_recall).otherwise(1 - p_recall))).alias(
            "log_loss"
        ),
    )


def recall_calibration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of predicted recall probabilities on held-out tests."""
    return recall_calibration(
        predict_recall(read_table(spark, data_dir, "pub_revlogs"))
    )
