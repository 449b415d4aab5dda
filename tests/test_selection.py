"""Tests for histogram-based exact order statistics and row counts from Parquet footers."""

import numpy as np
import pyarrow as pa
import pytest

from studylog.operators import selection
from studylog.plans import profile_sql
from studylog.plans.profile import get_table_shapes
from studylog.sources.tables import import_release
from tests.support.comparison import assert_matches_sql
from tests.support.storage import physical_plan

QUANTILE_LEVELS = [0, 0.25, 0.5, 0.75, 1]


@pytest.fixture(scope="module")
def table():
    rng, n_rows = np.random.default_rng(0), 100_002
    return pa.table(
        {
            "wide": rng.integers(-(2**63), 2**63 - 1, n_rows, endpoint=True),
            "skewed": np.where(
                rng.random(n_rows) < 0.5, 7, rng.geometric(1e-6, n_rows)
            ),
            "two_ends": np.repeat([-(2**63), 2**63 - 1], n_rows // 2),
            "one_value": pa.array([5] + [None] * (n_rows - 1)),
            "no_value": pa.nulls(n_rows, pa.int64()),
        }
    )


def test_quantiles_are_exact_with_few_passes_and_bins(spark, table, monkeypatch):
    df = spark.createDataFrame(table)
    original_count_cells = selection.count_cells
    bins_per_pass = []

    def count_cells_spy(*args):
        bins = original_count_cells(*args)
        bins_per_pass.append(sum(map(len, bins.values())))
        return bins

    monkeypatch.setattr(selection, "count_cells", count_cells_spy)
    sketches = df.agg(
        *(selection.sketch_brackets(name, QUANTILE_LEVELS) for name in df.columns)
    ).first()
    actual = selection.exact_quantiles(
        df, dict(zip(df.columns, sketches)), QUANTILE_LEVELS
    )
    assert actual.pop("no_value") == [None] * len(QUANTILE_LEVELS)
    for name, quantiles in actual.items():
        values = table[name].drop_null().to_numpy().astype(float)
        assert quantiles == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), rel=1e-12
        )
    assert len(bins_per_pass) <= 3 and sum(bins_per_pass) < len(table) / 50


@pytest.mark.parametrize("bracket", [(0, 0), (-(2**63), 2**63 - 1)])
def test_values_at_ranks_are_exact_with_inaccurate_initial_bracket(
    spark, table, bracket
):
    targets = [
        (name, rank)
        for name in ("wide", "skewed")
        for rank in (0, 70_000, len(table) - 1)
    ]
    actual = selection.values_at_ranks(
        spark.createDataFrame(table), dict.fromkeys(targets, bracket)
    )
    assert actual == {
        (name, rank): np.sort(table[name])[rank] for name, rank in targets
    }


def test_table_shapes_use_aggregate_pushdown(spark, odd_dir):
    for data_dir in (odd_dir, import_release(spark, odd_dir).root):
        shapes = get_table_shapes(spark, data_dir)
        assert physical_plan(shapes).count("PushedAggregation: [COUNT(*)]") == 3
        assert_matches_sql(shapes, profile_sql.TABLE_SHAPES_SQL, odd_dir)
    assert "FileScan" in physical_plan(
        spark.read.parquet(f"{odd_dir}/pub_cards.parquet")
    )
