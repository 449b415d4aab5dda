"""A model for predicting answer time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.models.history import with_holdout
from studylog.operators.windows import plan_windows
from studylog.schemas import USER_KEY
from studylog.scratch import stage
from studylog.sources.tables import read_table

_ANSWER_TYPE_COLUMNS = ["state", "rating"]

# Pseudo-count that shrinks each effect toward zero.
_SHRINKAGE = 2


def predict_answer_time(revlogs: DataFrame) -> DataFrame:
    """Predict durations for the last fifth of each user's timed answers, training on the rest.

    Log duration is modelled as a global mean plus a (state, rating) effect plus a user effect.
    Estimates for rare combinations and new users shrink toward the global mean.
    """
    timed_reviews = revlogs.filter(F.col("duration") > 0)
    answers = stage(
        with_holdout(timed_reviews, plan_windows(timed_reviews, USER_KEY)).select(
            "user_id", "row_pos", *_ANSWER_TYPE_COLUMNS, "duration", "held_out"
        )
    )
    train_df = answers.filter(~F.col("held_out")).withColumn(
        "log_ms", F.log("duration")
    )
    global_mean = train_df.agg(F.avg("log_ms")).first()[0] or 0.0

    def estimate_effect(residual: Column) -> Column:
        return F.sum(residual) / (F.count("*") + _SHRINKAGE)

    centred_log_ms = F.col("log_ms") - global_mean
    type_effects = stage(
        train_df.groupBy(*_ANSWER_TYPE_COLUMNS).agg(
            estimate_effect(centred_log_ms).alias("kind_effect")
        )
    )
    user_effects = (
        train_df.join(type_effects, _ANSWER_TYPE_COLUMNS)
        .groupBy("user_id")
        .agg(estimate_effect(centred_log_ms - F.col("kind_effect")).alias("pace"))
    )
    predicted_ms = F.exp(global_mean + F.col("kind_effect") + F.col("pace"))
    return (
        answers.filter("held_out")
        .join(type_effects, _ANSWER_TYPE_COLUMNS, "left")
        .join(user_effects, "user_id", "left")
        .fillna(0.0, ["kind_effect", "pace"])
        .select("user_id", "row_pos", "duration", predicted_ms.alias("predicted_ms"))
    )


def predict_answer_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each user's latest answers, for use in study time planning."""
    return predict_answer_time(read_table(spark, data_dir, "pub_revlogs"))
