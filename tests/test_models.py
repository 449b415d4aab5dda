"""Tests that compare model fits with dense reference solutions and score holdout predictions."""

import numpy as np
import pandas as pd
import pytest

from studylog.models import (
    ConvergenceError,
    ability,
    answer_time,
    backtest,
    habits,
    logistic,
    memory_states,
    recall,
)
from studylog.models.logistic import fit_logistic, fit_logistic_by_group
from studylog.schemas import FLAT_TABLE_SCHEMAS
from tests.support.comparison import assert_same_rows

CARD_KEY = ["user_id", "card_id"]
REVIEW_KEY = ["user_id", "row_pos"]


def load_reviews(data_dir):
    reviews = pd.read_parquet(f"{data_dir}/pub_revlogs.parquet").sort_values(REVIEW_KEY)
    return reviews.assign(passed=reviews.rating > 1)


def get_holdout_mask(rows):
    by_user = rows.groupby("user_id")
    return by_user.cumcount(ascending=False) < by_user.row_pos.transform("size") // 5


def as_rows(pdf):
    return list(pdf.itertuples(index=False, name=None))


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def log_loss(labels, probs):
    return -np.log(np.where(labels, probs, 1 - probs)).mean()


def fit_dense_logistic(design, labels, penalties):
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalties)
        weights += np.linalg.solve(
            hessian, design.T @ (labels - probs) - penalties * weights
        )
    return weights


def create_uniform_reviews(spark, n_users, rating):
    rows = [
        (user, n, n % 2, n, rating, 2, 900, 1, 9)
        for user in range(n_users)
        for n in range(20)
    ]
    return spark.createDataFrame(rows, FLAT_TABLE_SCHEMAS["pub_revlogs"])


def test_fitted_stability_maximises_likelihood(spark, data_dir):
    recall_tests = load_reviews(data_dir).query("elapsed_days >= 1")
    fits = recall.fit_forgetting_curves_query(spark, data_dir).collect()
    assert sorted(fit.user_id for fit in fits) == sorted(set(recall_tests.user_id))
    for fit in fits:
        user_tests = recall_tests[recall_tests.user_id == fit.user_id]
        neighbours = np.clip(
            fit.stability_days * np.array([1, 0.9999, 1.0001]), 0.1, 36_500
        )
        candidates = np.concatenate([neighbours, np.geomspace(0.1, 36_500, 50)])
        log_pass = (
            np.log(0.9) * user_tests.elapsed_days.to_numpy() / candidates[:, None]
        )
        log_likelihood = np.where(
            user_tests.passed, log_pass, np.log(-np.expm1(log_pass))
        ).sum(axis=1)
        assert log_likelihood.argmax() == 0
        assert (fit.n_tests, fit.n_passed) == (len(user_tests), user_tests.passed.sum())


@pytest.mark.parametrize(("rating", "stability"), [(1, 0.1), (3, 36_500.0)])
def test_models_handle_single_class_labels(spark, rating, stability):
    reviews_df = create_uniform_reviews(spark, 1, rating)
    assert recall.fit_forgetting_curves(reviews_df).first().stability_days == stability
    assert recall.fit_recall_model(reviews_df).collect() == []
    probs = [row.p_recall for row in recall.predict_recall(reviews_df).collect()]
    assert len(probs) == 4 and all(0 < prob < 1 for prob in probs)


def test_recall_weights_minimise_regularised_loss(spark, data_dir):
    reviews = load_reviews(data_dir)
    reviews["passes"] = reviews.groupby(
        CARD_KEY
    ).passed.cumsum() - reviews.passed.astype(int)
    reviews["fails"] = reviews.groupby(CARD_KEY).cumcount() - reviews.passes
    recall_tests = reviews.query("elapsed_days >= 1")
    fitted = recall.fit_recall_model_query(spark, data_dir).collect()
    if recall_tests.empty:
        assert fitted == []
        return
    features = np.log(
        [recall_tests.elapsed_days, recall_tests.passes + 1, recall_tests.fails + 1]
    )
    design = np.column_stack([np.ones(len(recall_tests)), *features])
    weights = fit_dense_logistic(
        design, recall_tests.passed.to_numpy(), np.array([0, 1, 1, 1])
    )
    expected = dict(zip(["intercept", "log_gap", "log_passes", "log_fails"], weights))
    assert {row.term: row.weight for row in fitted} == pytest.approx(
        expected, abs=0.002
    )
    assert [row.n_tests for row in fitted] == [len(recall_tests)] * 4


def test_recall_is_predicted_for_each_users_holdout_rows(spark, data_dir):
    recall_tests = load_reviews(data_dir).query("elapsed_days >= 1")
    predictions = recall.predict_recall_query(spark, data_dir).collect()
    expected = recall_tests[get_holdout_mask(recall_tests)][
        [*REVIEW_KEY, "card_id", "passed"]
    ]
    assert_same_rows([row[:4] for row in predictions], as_rows(expected))
    assert all(0 < row.p_recall < 1 for row in predictions)


def test_recall_predictions_beat_pass_rate_baseline_without_leakage(spark, sample_dir):
    reviews = load_reviews(sample_dir)
    recall_tests = reviews.query("elapsed_days >= 1")
    predictions = recall.predict_recall_query(spark, sample_dir).toPandas()
    baseline = log_loss(
        predictions.passed, recall_tests[~get_holdout_mask(recall_tests)].passed.mean()
    )
    assert log_loss(predictions.passed, predictions.p_recall) < 0.9 * baseline

    last_tests = recall_tests[get_holdout_mask(recall_tests)].groupby("user_id").tail(1)
    reviews.loc[last_tests.index, "rating"] = np.where(last_tests.passed, 1, 3)
    rerun_df = recall.predict_recall(
        spark.createDataFrame(reviews.drop(columns="passed"))
    )
    assert_same_rows(
        rerun_df.drop("passed"), as_rows(predictions.drop(columns="passed"))
    )


def test_answer_time_is_predicted_for_each_users_holdout_rows(spark, data_dir):
    timed_reviews = load_reviews(data_dir).query("duration > 0")
    predictions = answer_time.predict_answer_time_query(spark, data_dir).collect()
    expected = timed_reviews[get_holdout_mask(timed_reviews)][[*REVIEW_KEY, "duration"]]
    assert_same_rows([row[:3] for row in predictions], as_rows(expected))
    assert all(0 < row.predicted_ms < np.inf for row in predictions)


def test_answer_time_predictions_beat_median_baseline_without_leakage(
    spark, sample_dir
):
    timed_reviews = load_reviews(sample_dir).query("duration > 0")
    predictions = answer_time.predict_answer_time_query(spark, sample_dir).toPandas()

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / predictions.duration)).mean()

    baseline = mean_abs_log_error(
        timed_reviews[~get_holdout_mask(timed_reviews)].duration.median()
    )
    assert mean_abs_log_error(predictions.predicted_ms) < 0.8 * baseline

    masked = timed_reviews.assign(
        duration=timed_reviews.duration.mask(get_holdout_mask(timed_reviews), 1)
    )
    rerun_df = answer_time.predict_answer_time(spark.createDataFrame(masked))
    assert_same_rows(
        rerun_df.drop("duration"), as_rows(predictions.drop(columns="duration"))
    )


def compute_standardised_features(data_dir):
    def compute_habit_features(rows):
        days = rows.day_offset
        indicators = [
            rows.rating == 1,
            rows.rating == 2,
            rows.rating == 4,
            rows.duration > 10_000,
        ]
        return [
            *np.mean(indicators, axis=1),
            days.nunique() / (days.max() - days.min() + 1),
        ]

    by_user = load_reviews(data_dir).groupby("user_id")
    features = pd.DataFrame(
        {
            user: compute_habit_features(rows)
            for user, rows in by_user
            if len(rows) >= 20
        }
    ).T
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def test_distances_are_measured_to_assigned_cluster_centroid(spark, data_dir):
    points = compute_standardised_features(data_dir)
    assignments = (
        habits.cluster_users_query(spark, data_dir).toPandas().set_index("user_id")
    )
    assert sorted(assignments.index) == sorted(points.index)
    for _, cluster in assignments.groupby("cluster_id"):
        members = points.loc[cluster.index]
        assert list(cluster.distance) == pytest.approx(
            np.linalg.norm(members - members.mean(), axis=1)
        )


def test_cluster_inertia_is_close_to_best_of_many_restarts(spark, sample_dir):
    points = compute_standardised_features(sample_dir).to_numpy()
    rng = np.random.default_rng(0)

    def compute_kmeans_inertia():
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[nearest == n].mean(axis=0) for n in set(nearest)]
            )
        return squared_distances.min(axis=1).sum()

    assignments = habits.cluster_users_query(spark, sample_dir).toPandas()
    assert set(assignments.cluster_id) == {0, 1, 2, 3}
    assert (assignments.distance**2).sum() <= 1.1 * min(
        compute_kmeans_inertia() for _ in range(300)
    )


def test_identical_users_leave_no_empty_clusters(spark):
    assignments = habits.cluster_users(
        create_uniform_reviews(spark, 9, rating=3)
    ).collect()
    assert {(row.cluster_id, row.distance) for row in assignments} == {
        (n, 0.0) for n in range(4)
    }


def estimate_dense_abilities(answers):
    users = pd.get_dummies(answers.user_id)
    cards = pd.get_dummies(answers.cid)
    design = np.hstack([users.to_numpy(float), -cards.to_numpy(float)])
    labels = (answers.button_chosen > 1).to_numpy()
    keys = [*(("user", user) for user in users), *(("card", card) for card in cards)]
    estimates = fit_dense_logistic(design, labels, np.ones(len(keys)))
    return {
        (*key, n): estimate
        for key, n, estimate in zip(keys, np.abs(design).sum(axis=0), estimates)
    }


def test_abilities_and_difficulties_are_within_tolerance_of_optimum(spark, data_dir):
    answers = (
        pd.read_parquet(f"{data_dir}/raw_reviews.parquet")
        .query("button_chosen >= 1 and not (review_kind == 3 and ease_factor == 0)")
        .sort_values(["id", "pos"])
        .drop_duplicates(["user_id", "cid"])
    )
    expected = estimate_dense_abilities(answers[answers.duplicated("cid", keep=False)])
    fitted = ability.fit_ability_difficulty_query(spark, data_dir).collect()
    actual = {row[:3]: row.estimate for row in fitted}
    assert actual == pytest.approx(expected, abs=ability.TOLERANCE)


def test_abilities_converge_for_large_disconnected_components(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            100 * component + user,
            card,
            card,
            100 * component + card,
            0,
            button,
            0,
            0,
            0,
            0,
            0,
            0,
        )
        for component, pass_rate in enumerate([0.2, 0.9])
        for user in range(70)
        for card, button in enumerate(
            np.where(rng.random(70) < pass_rate, 3, 1).tolist()
        )
    ]
    reviews_df = spark.createDataFrame(rows, FLAT_TABLE_SCHEMAS["raw_reviews"])
    actual = {
        row[:3]: row.estimate
        for row in ability.fit_ability_difficulty(reviews_df).collect()
    }
    assert actual == pytest.approx(
        estimate_dense_abilities(reviews_df.toPandas()), abs=ability.TOLERANCE
    )


@pytest.mark.parametrize("separable", [False, True])
def test_constant_feature_has_zero_weight(spark, separable):
    rng = np.random.default_rng(1)
    samples = pd.DataFrame(
        {"one": 1.0, "fixed": np.log(3), "x": np.log1p(rng.integers(9, size=700))}
    )
    samples["passed"] = samples.x > (1 if separable else rng.random(700) * 3)
    df = spark.createDataFrame(samples)
    weights, _ = fit_logistic(df, {"fixed": df.fixed, "x": df.x}, df.passed)
    design = samples[["one", "fixed", "x"]].to_numpy()
    expected = fit_dense_logistic(
        design, samples.passed.to_numpy(), np.array([0, 1, 1])
    )
    assert list(weights.values()) == pytest.approx(expected, abs=0.002)


def test_grouped_logistic_fit_matches_dense_fit_per_group(spark):
    rng = np.random.default_rng(0)
    samples = pd.DataFrame(
        {"group": np.repeat([1, 2, 3], [400, 40, 1]), "x": rng.normal(size=441)}
    )
    samples["n_passed"] = (
        rng.random(441) < sigmoid(samples.group * samples.x - 1)
    ).astype(int)
    samples = samples.assign(one=1.0, offset=0.0, n_cases=1)
    fits_df = fit_logistic_by_group(
        spark.createDataFrame(samples), "group", ["one", "x"], [0, 0], 2.0
    )
    assert sorted(row.group for row in fits_df.collect()) == [1, 2, 3]
    for group, weights in fits_df.collect():
        group_samples = samples[samples.group == group]
        design = group_samples[["one", "x"]].to_numpy()
        labels = group_samples.n_passed.to_numpy()
        assert weights == pytest.approx(
            fit_dense_logistic(design, labels, np.full(2, 2)), abs=0.005
        )


def test_every_reviewed_card_has_valid_memory_state(spark, data_dir):
    cards = load_reviews(data_dir).groupby(CARD_KEY).day_offset.agg(["size", "max"])
    cards["idle"] = cards.groupby("user_id")["max"].transform("max") - cards["max"]
    states = memory_states.fit_memory_states_query(spark, data_dir).collect()
    assert_same_rows([state[:5] for state in states], as_rows(cards.reset_index()))
    for state in states:
        assert 0.1 <= state.stability_days <= 36_500 and 1 <= state.difficulty <= 10
        lapse_odds = state.days_since_review / (9 * state.stability_days)
        assert state.p_recall == pytest.approx(1 / (1 + lapse_odds))


def test_memory_states_beat_baseline_on_next_review(spark, sample_dir):
    reviews = load_reviews(sample_dir)
    next_reviews = (
        reviews[get_holdout_mask(reviews)]
        .groupby(CARD_KEY)
        .head(1)
        .query("elapsed_days >= 1")
    )
    train = reviews[~get_holdout_mask(reviews)]
    states = memory_states.fit_memory_states(spark.createDataFrame(train)).toPandas()
    holdout = next_reviews.merge(states, on=CARD_KEY)
    probs = 1 / (1 + holdout.elapsed_days / (9 * holdout.stability_days))
    baseline = log_loss(holdout.passed, train.query("elapsed_days >= 1").passed.mean())
    assert len(holdout) > 500
    assert log_loss(holdout.passed, probs) < 0.9 * baseline


def test_calibration_bins_summarise_predictions(spark, data_dir):
    predictions = recall.predict_recall_query(spark, data_dir).toPandas()
    expected = [
        (
            int(bin_id),
            len(rows),
            rows.p_recall.mean(),
            rows.passed.mean(),
            log_loss(rows.passed, rows.p_recall),
        )
        for bin_id, rows in predictions.groupby(np.floor(predictions.p_recall * 20))
    ]
    assert_same_rows(recall.recall_calibration_query(spark, data_dir), expected)


def test_higher_retention_target_requires_more_reviews(spark, odd_dir):
    schema = "user_id long, stability_days double, days_since_review long"
    states_df = spark.createDataFrame(
        [(1, 10.0, 12), (1, 40.0, 5), (1, 0.1, 0)], schema
    )
    expected = [(1, 75, 3, 0, 1 / 30 + 1 / 120 + 1), (1, 90, 3, 1, 1 / 10 + 1 / 40 + 1)]
    assert_same_rows(memory_states.retention_workload(states_df, [75, 90]), expected)

    workload = memory_states.retention_workload_query(spark, odd_dir).toPandas()
    by_user = workload.sort_values("target_percent").groupby("user_id")
    assert set(workload.user_id) == set(load_reviews(odd_dir).user_id)
    assert by_user.reviews_per_day.is_monotonic_increasing.all()
    assert by_user.n_due.is_monotonic_increasing.all()


@pytest.mark.parametrize(
    ("module", "limit", "query"),
    [
        (ability, "MAX_UPDATES", ability.fit_ability_difficulty_query),
        (logistic, "MAX_NEWTON_STEPS", memory_states.fit_memory_states_query),
        (logistic, "MAX_ITERATIONS", recall.fit_recall_model_query),
        (habits, "MAX_ITERATIONS", habits.cluster_users_query),
    ],
)
def test_fit_raises_when_not_converged(
    spark, sample_dir, monkeypatch, module, limit, query
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(ConvergenceError):
        query(spark, sample_dir)


def test_backtest_matches_independent_fit_per_user_and_fold(spark, data_dir):
    def fit_stability(train):
        log_bounds = np.log([0.1, 36_500])
        for _ in range(60):
            decay = (
                -np.log(0.9) * train.elapsed_days.to_numpy() / np.exp(log_bounds.mean())
            )
            gradient = np.where(
                train.passed, decay, decay * np.exp(-decay) / np.expm1(-decay)
            ).sum()
            log_bounds[int(gradient <= 0)] = log_bounds.mean()
        return np.exp(log_bounds.mean())

    def build_design_matrix(rows):
        counts = [rows.elapsed_days, rows.passes + 1, rows.earlier - rows.passes + 1]
        return np.column_stack([np.ones(len(rows)), *map(np.log, counts)])

    reviews, expected = load_reviews(data_dir), []
    by_card = reviews.groupby(CARD_KEY)
    reviews = reviews.assign(
        earlier=by_card.cumcount(), passes=by_card.passed.cumsum() - reviews.passed
    )
    for user, user_tests in reviews.query("elapsed_days >= 1").groupby("user_id"):
        folds = 6 * np.arange(len(user_tests)) // len(user_tests)
        for fold in range(1, 6) if len(user_tests) >= 6 else ():
            train, holdout = user_tests[folds < fold], user_tests[folds == fold]
            predictions = dict.fromkeys(
                ["average", "history"], np.full(len(holdout), train.passed.mean())
            )
            predictions["curve"] = 0.9 ** (
                holdout.elapsed_days.to_numpy() / fit_stability(train)
            )
            if train.passed.nunique() == 2:
                weights = fit_dense_logistic(
                    build_design_matrix(train),
                    train.passed.to_numpy(),
                    np.array([0, 1, 1, 1]),
                )
                predictions["history"] = sigmoid(build_design_matrix(holdout) @ weights)
            for model_name, raw_probs in predictions.items():
                probs = np.clip(raw_probs, 0.001, 0.999)
                scores = log_loss(holdout.passed, probs), probs.mean()
                expected.append(
                    (int(user), fold, model_name, len(holdout), *map(float, scores))
                )
    assert_same_rows(backtest.backtest_recall_models_query(spark, data_dir), expected)
