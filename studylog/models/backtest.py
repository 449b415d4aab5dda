"""Compare recall models per user with an expanding-window backtest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import truncating_divide
from studylog.functions.memory import clamp, recall_probability, sigmoid
from studylog.functions.reviews import is_recalled, is_recall_test
from studylog.models.history import with_card_history
from studylog.models.logistic import fit_logistic_by_group, weighted_sum
from studylog.models.recall import FORECAST_RANGE, card_features, fit_forgetting_curves
from studylog.operators.lookups import join_aggregate
from studylog.operators.measures import group_sum, position
from studylog.operators.windows import Windows, plan_by_user
from studylog.schemas import USER_KEY
from studylog.scratch import stage
from studylog.sources.tables import read_table

N_FOLDS = 6

_FEATURES = ("one", "log_gap", "log_passes", "log_fails")


def backtest_recall_models(revlogs: DataFrame) -> DataFrame:
    """Score three models per user on each fold after the first, training on all earlier folds.

    ``average`` is the pass rate, ``curve`` the user's forgetting curve, and ``history`` the ridge
    regression of `fit_recall_model`, falling back to the average for single-class training data.
    Users with fewer recall tests than folds are excluded. All fits run together as aggregations.
    """
    recall_tests = stage(plan_by_user(revlogs).chain(revlogs, _assign_folds))
    fit_key = F.struct("user_id", "fold")
    later_folds = F.sequence(F.col("fold") + 1, F.lit(N_FOLDS - 1))
    train_df = recall_tests.filter(F.col("fold") < N_FOLDS - 1).withColumn(
        "fold", F.explode(later_folds)
    )
    models = _fit_models(train_df.withColumn("fit", fit_key))

    history_forecast = sigmoid(F.col("offset") + weighted_sum(_FEATURES))
    forecasts = {
        "average": F.col("average"),
        "curve": recall_probability(F.col("elapsed_days") / F.col("stability_days")),
        "history": F.coalesce(history_forecast, "average"),
    }
    predictions = (
        join_aggregate(recall_tests.withColumn("fit", fit_key), models, "fit")
        .withColumns(
            {name: clamp(value, *FORECAST_RANGE) for name, value in forecasts.items()}
        )
        .unpivot(
            ["user_id", "fold", "rating"], list(forecasts), "model_name", "forecast"
        )
    )
    likelihood = F.when(is_recalled(), F.col("forecast")).otherwise(
        1 - F.col("forecast")
    )
    return predictions.groupBy("user_id", "fold", "model_name").agg(
        F.count("*").alias("n_tests"),
        F.avg(-F.log(likelihood)).alias("log_loss"),
        F.avg("forecast").alias("mean_forecast"),
    )


def _assign_folds(revlogs: DataFrame, windows: Windows) -> DataFrame:
    recall_tests = windows.settle(
        with_card_history(revlogs, windows).filter(is_recall_test())
    )
    numbered_tests = windows.add(
        recall_tests,
        USER_KEY,
        ["row_pos"],
        number=position(),
        n_tests=group_sum(F.lit(1)),
    )
    fold = truncating_divide(N_FOLDS * (F.col("number") - 1), F.col("n_tests"))
    return (
        numbered_tests.filter(F.col("n_tests") >= N_FOLDS)
        .withColumns({"fold": fold, "one": F.lit(1.0), **card_features()})
        .select("user_id", "fold", "rating", "elapsed_days", *_FEATURES)
    )


def _fit_models(train_df: DataFrame) -> DataFrame:
    """Fit all three models and return one row of parameters per ``fit`` key."""
    case_counts = train_df.groupBy("fit", *_FEATURES).agg(
        F.count("*").alias("n_cases"), F.count_if(is_recalled()).alias("n_passed")
    )
    n_passed = F.col("n_passed")
    n_tests = F.col("n_tests")
    # The intercept is unpenalised, so offsetting by the pass rate's log-odds only affects speed.
    offset = F.log(F.try_divide(n_passed, n_tests - n_passed))
    curves = stage(
        fit_forgetting_curves(train_df, "fit").withColumns(
            {"average": n_passed / n_tests, "offset": offset}
        )
    )
    two_class_cases = stage(
        case_counts.join(curves.select("fit", "offset").dropna(), "fit")
    )
    weights = fit_logistic_by_group(
        two_class_cases, "fit", _FEATURES, [0] * 4, [0, 1, 1, 1], tolerance=1e-5
    )
    return curves.join(weights, "fit", "left")


def backtest_recall_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well each recall model forecasts each user's later recall tests."""
    return backtest_recall_models(read_table(spark, data_dir, "pub_revlogs"))
