"""Example-based and property-based tests for the numerical functions."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gradfree.functions import updates, vectors
from gradfree.functions.batches import (
    apply_tiled,
    map_vectors,
    one_hot_rows,
    split_by,
    to_matrix,
)
from gradfree.functions.draws import portable_uniform_vector, uniform_rows
from gradfree.functions.moments import SOLVERS, MomentAccumulator
from tests.support import INF, NAN, assert_close, get_physical_plan

numbers = st.floats(-50, 50)
penalties = st.floats(0.1, 20)
deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def evaluate(spark, column_fn, *values, kind="array<double>"):
    df = spark.createDataFrame([(value,) for value in values], f"v {kind}")
    return [row[0] for row in df.select(column_fn(col("v"))).collect()]


@pytest.mark.parametrize(
    ("name", "expected"),
    [("relu", [0, 0, 0, 2, 1000]), ("sigmoid", [0, 0.11920292, 0.5, 0.88079708, 1])],
)
def test_spark_and_numpy_activations_match(spark, name, expected):
    values = [-1000.0, -2.0, 0.0, 2.0, 1000.0]
    assert_close(evaluate(spark, getattr(vectors, name), values)[0], expected)
    assert_close(updates.activate(np.array(values), name), expected)


def test_relu_propagates_null_and_nan(spark):
    ((null, nan),) = evaluate(spark, vectors.relu, [None, NAN])
    assert null is None and np.isnan(nan)


def test_one_hot_encodes_valid_labels_and_rejects_invalid_ones(spark):
    targets = evaluate(
        spark, lambda v: vectors.one_hot(v, 3), 0, 2, 3, -1, None, kind="int"
    )
    assert targets == [[1, 0, 0], [0, 0, 1], None, None, None]
    with pytest.raises(ValueError, match="labels from 0 to 2"):
        one_hot_rows(np.array([1.5]), 3)


def test_ties_resolve_to_lowest_class_with_zero_margin(spark):
    assert evaluate(spark, vectors.predict_class, [1.0, 3.0, 3.0], [0.0, 0.0]) == [1, 0]
    assert evaluate(spark, vectors.margin, [1.0, 3.0, 3.0], [0.5, -1.0, 2.0]) == [
        0,
        1.5,
    ]


@pytest.mark.parametrize(
    ("weights", "beta", "gamma", "expected"),
    [
        ([1, 2], 5, 5, [4 / 3, 2 / 3]),
        ([1, 2], 2, 3, [17 / 13, 8 / 13]),
        ([0, 0], 5, 5, [1, 0]),
    ],
)
def test_activation_update(weights, beta, gamma, expected):
    update = updates.ActivationUpdate(np.array([weights], float), beta, gamma, "relu")
    assert_close(update(np.array([[1.0, -1.0]]), np.array([[3.0]]))[0], expected)


@pytest.mark.parametrize(
    ("a", "m", "beta", "gamma", "activation", "expected"),
    [
        (2, 1, 5, 5, "relu", 1.5),
        (1, -3, 5, 5, "relu", -3),
        (3, -1, 5, 5, "relu", 1),
        (2, -1, 5, 5, "relu", -1),
        (-2, 1, 5, 5, "relu", 0),
        pytest.param(1, -1, 1, 3, "relu", 0.5, id="tie"),
        (0.880797078, 2, 5, 5, "sigmoid", 1.440398539),
    ],
)
def test_hidden_update(a, m, beta, gamma, activation, expected):
    actual = updates.hidden_update(
        *np.array([[a], [m]], float), beta, gamma, activation
    )
    assert_close(actual, [expected])


@deterministic_settings
@given(numbers, numbers, penalties, penalties)
def test_hidden_update_is_no_worse_than_grid_search(a, m, beta, gamma):
    def cost(z):
        return gamma * (a - np.maximum(z, 0)) ** 2 + beta * (z - m) ** 2

    actual = updates.hidden_update(np.array([a]), np.array([m]), beta, gamma, "relu")
    assert cost(actual)[0] <= cost(np.linspace(-50, 50, 4001)).min() + 1e-9


@deterministic_settings
@given(st.floats(-4, 4), st.floats(-0.2, 0.2))
def test_newton_update_approximates_sigmoid_cost_minimum(m, residual):
    a = 1 / (1 + np.exp(-m)) + residual
    grid = np.linspace(m - 2, m + 2, 40001)
    expected = grid[
        np.argmin(10 * (a - 1 / (1 + np.exp(-grid))) ** 2 + (grid - m) ** 2)
    ]
    actual = updates.newton_hidden_update(
        np.array([a]), np.array([m]), beta=1, gamma=10
    )
    assert actual[0] == pytest.approx(expected, abs=0.01)


def test_output_and_multiplier_updates():
    projection = np.array([0.5, 0.2])
    outputs = updates.output_update(np.array([1, 0]), np.ones(2), projection, beta=5)
    assert_close(outputs, [5 / 12, 0])
    assert_close(updates.multiplier_step(outputs, projection, beta=5), [-5 / 12, -1])


@pytest.mark.parametrize("solver", SOLVERS)
@pytest.mark.parametrize(("value_in", "value_out"), [(NAN, 1.0), (1.0, INF)])
def test_fit_rejects_non_finite_samples(solver, value_in, value_out):
    moments = MomentAccumulator()
    moments.add_samples(np.array([[value_in]]), np.array([[value_out]]), solver)
    with pytest.raises(FloatingPointError):
        moments.fit(n_inputs=1)


@pytest.mark.parametrize("solver", SOLVERS)
def test_weighted_moments_scale_sample_contributions(solver):
    old = MomentAccumulator()
    new = MomentAccumulator()
    old.add_samples(np.ones((1, 1)), np.array([[10.0]]), solver)
    new.add_samples(np.ones((1, 1)), np.array([[0.0]]), solver)
    assert_close(new.merged(old.weighted(0.25)).fit(n_inputs=1), [[2.0]])


def test_random_init_is_uniform_independent_and_keyed_by_id():
    ids = np.arange(-1000, 1000) * 2**33
    values = uniform_rows(ids, 50, seed=42, stream=1)
    bin_fractions = np.histogram(values, bins=10, range=(0, 1))[0] / values.size
    assert values.min() >= 0 and values.max() < 1
    assert np.abs(bin_fractions - 0.1).max() < 2 / np.sqrt(values.size)
    assert np.array_equal(uniform_rows(ids[::-7], 50, seed=42, stream=1), values[::-7])
    other_draws = [uniform_rows(ids, 50, 42, 2), uniform_rows(ids, 50, 43, 1)]
    shifted_draws = [np.roll(values, 1, axis=0), np.roll(values, 1, axis=1)]
    for other in [*other_draws, *shifted_draws, uniform_rows(ids + 1, 50, 42, 1)]:
        assert abs(np.corrcoef(values.ravel(), other.ravel())[0, 1]) < 0.02


def test_portable_uniform_vector_matches_known_values(spark):
    actual = evaluate(
        spark,
        lambda n: portable_uniform_vector(n, 3, seed=42, stream=1),
        0,
        1,
        kind="bigint",
    )
    expected = [[0.560601, 0.657756, 0.537732], [0.810070, 0.919416, 0.190208]]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@pytest.mark.parametrize("seed", [42, -(10**44)])
def test_portable_uniform_vector_batched_md5_matches_hashlib(spark, seed):
    ids = [None, -(2**63), 2**63 - 1, *(7**power for power in range(22))]
    ids_df = spark.createDataFrame([(sample_id,) for sample_id in ids], "id bigint")
    vectors_df = ids_df.select(
        "id", portable_uniform_vector(col("id"), 3000, seed, stream=2)
    )
    assert "md5(" not in get_physical_plan(vectors_df)
    for sample_id, values in vectors_df.collect():
        key_prefix = f"{seed}:z2" if sample_id is None else f"{seed}:z2:{sample_id}"
        digests = (
            hashlib.md5(f"{key_prefix}:{j}".encode()).hexdigest() for j in range(3000)
        )
        assert values == [int(digest[:8], 16) / 2**32 for digest in digests]


@pytest.mark.parametrize("rows", [[[1.0], [1.0, 2.0]], [[1.0], None], [[1.0], [None]]])
def test_to_matrix_rejects_ragged_or_null_vectors(rows):
    with pytest.raises(ValueError, match="non-null elements"):
        to_matrix(pa.array(rows))


def test_split_by_treats_null_as_a_key():
    batch = pa.record_batch(
        {"a": ["x", None, "x", "x"], "b": [1, 1, 2, 1], "v": [1, 2, 3, 4]}
    )
    groups = {key: rows["v"].to_pylist() for key, rows in split_by(batch, ["a", "b"])}
    assert groups == {("x", 1): [1, 4], ("x", 2): [3], (None, 1): [2]}


def test_apply_tiled_is_batch_invariant():
    rng = np.random.default_rng(1)
    rows = rng.random((700, 784))
    weights = rng.normal(size=(784, 10))
    full_result = apply_tiled(lambda tile: tile @ weights, rows)
    for row_slice in (slice(3, 4), slice(5, 18), slice(251, 700)):
        assert np.array_equal(
            apply_tiled(lambda tile: tile @ weights, rows[row_slice]),
            full_result[row_slice],
        )


def test_map_vectors_returns_null_for_invalid_vectors(spark):
    rows = [None, [1.0, 2.0], [], [1.0, NAN], [None, 1.0], [3.0, 4.0], [1.0, 2.0, 3.0]]
    doubled = evaluate(
        spark, lambda v: map_vectors(v, 2, lambda matrix: 2 * matrix), *rows
    )
    assert doubled == [None, [2, 4], None, None, None, [6, 8], None]
