"""Tests for the efficiency and exactness of operations run per sample or per small group."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, forall

from gradfree.functions.moments import InputBasis
from gradfree.functions.updates import hidden_update
from gradfree.functions.vectors import all_finite, is_finite
from tests.support import NAN, get_physical_plan


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("number_type", ["float", "double"])
def test_all_finite_matches_forall_without_higher_order_functions(spark, number_type):
    invalid_vectors = [[1.0, value] for value in (None, NAN, np.inf, -np.inf)]
    rows = [
        (vector,) for vector in [None, [], [0.0, -3e38], [None, NAN], *invalid_vectors]
    ]
    df = spark.createDataFrame(rows, f"vector array<{number_type}>")
    result_df = df.select(all_finite(col("vector")))
    assert result_df.collect() == df.select(forall("vector", is_finite)).collect()
    assert "lambdafunction" not in get_physical_plan(result_df)


@pytest.mark.parametrize("n_off", [0, 20])
def test_hidden_update_with_few_inactive_units_avoids_allocating_third_matrix(n_off):
    activations, projection = np.random.default_rng(3).random((2, 300, 32))
    projection.flat[:n_off] = -9.0
    args = activations, projection, 5.0, 5.0, "relu"
    expected = np.where(projection < 0, projection, activations / 2 + projection / 2)
    np.testing.assert_array_equal(hidden_update(*args), expected)
    assert measure_peak_memory(hidden_update, *args) < 2.5 * projection.nbytes


def test_refit_without_all_zero_inputs_does_not_copy_basis_vectors():
    inputs = np.random.default_rng(4).normal(size=(300, 100))
    gram = inputs.T @ inputs
    assert measure_peak_memory(InputBasis.of, gram) < 1.5 * gram.nbytes


@pytest.mark.parametrize("n_dead", [0, 2, 6])
def test_underdetermined_refit_returns_minimum_norm_solution(n_dead):
    inputs, outputs = np.random.default_rng(5).normal(size=(2, 3, 6))
    inputs[:, :n_dead] = 0
    weights = InputBasis.of(inputs.T @ inputs).fit(outputs.T @ inputs)
    np.testing.assert_allclose(weights, outputs.T @ np.linalg.pinv(inputs).T, atol=1e-9)
