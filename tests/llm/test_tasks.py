"""Tests for summing arrays across Spark tasks."""

import numpy as np
import pytest

from studylog.llm.tasks import sum_over_tasks


@pytest.mark.parametrize("shape", [(3,), (700, 130)])
@pytest.mark.parametrize("n_rows", [0, 50])
def test_sums_are_exact_for_one_block_and_for_more_blocks_than_reducers(
    spark, shape, n_rows
):
    pattern = np.arange(np.prod(shape)).reshape(shape) % 1001 - 500

    def partial_sum(batches):
        return pattern * sum(int(batch["id"].to_numpy().sum()) for batch in batches)

    total = sum_over_tasks(spark.range(0, n_rows, numPartitions=3), partial_sum, shape)
    np.testing.assert_array_equal(total, pattern * sum(range(n_rows)))


def test_tree_aggregation_sums_many_tasks(spark, set_option):
    set_option("spark.sql.shuffle.partitions", 40)

    def partial_sum(batches):
        return np.array([1, sum(map(len, batches))])

    total = sum_over_tasks(spark.range(0, 500, numPartitions=45), partial_sum, (2,))
    assert total.tolist() == [45, 500]
