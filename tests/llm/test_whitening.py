from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gradfree.llm import spectrum
from gradfree.llm.documents import quantise_embedding
from gradfree.llm.whitening import fit_whitening, whitening_report
from gradfree.session import local_table
from tests.support import INF, NAN


def table(spark, vectors, ids=None):
    rows = zip(ids or range(len(vectors)), vectors, strict=True)
    conflicting_cols = dict.fromkeys(
        ["whitened", "deviation", "width", "count", "n"], lit("mine")
    )
    return local_table(spark, rows, "vec_id bigint, vector array<bigint>").withColumns(
        conflicting_cols
    )


def compute_characteristic_polynomial(matrix):
    """Compute characteristic polynomial coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for n in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // n)
    return coefficients


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.integers(1, 7),
    st.lists(st.sampled_from([0, 0, 0, 1, -1, 3, 10**12]), min_size=49),
)
def test_characteristic_polynomial_is_exact(size, entries):
    vectors = np.array(entries[: size * size], object).reshape(size, size)
    scatter = vectors.T @ vectors
    primes = spectrum.choose_crt_primes(scatter)
    residues = [spectrum.polynomial_modulo(scatter, prime) for prime in primes]
    assert spectrum.crt_reconstruct(
        residues, primes
    ) == compute_characteristic_polynomial(scatter)


def test_repeated_close_and_tiny_roots_are_isolated():
    roots = [10**25 + 1, 10**25, 64, 64, 64, 1]
    polynomial = np.array([1], object)
    for root in roots:
        polynomial = np.convolve(polynomial, np.array([1, -root], object))
    for index, root in enumerate(roots):
        low, high = spectrum.isolate_root(polynomial.tolist(), index)
        assert low < root <= high and high - low < Fraction(root, 2**90)


def test_eigenpairs_are_accurate_for_ill_conditioned_matrix(spark):
    basis = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)
    scatter = basis @ np.diag(np.array([10**30, 2, 1], object)) @ basis.T
    eigenvalues, vectors = spectrum.leading_eigenpairs(spark, scatter, 5)
    assert eigenvalues.tolist() == [9e30, 18, 9]
    np.testing.assert_allclose(
        np.abs(vectors.T @ basis.astype(float) / 3), np.eye(3), atol=1e-15
    )


def test_report_matches_brute_force_and_skips_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    valid = (rng.normal(size=(300, 6)) @ rng.normal(0, 40, (6, 6))).astype(int) + 10**15
    valid = [*valid.tolist(), valid[0].tolist(), valid[1].tolist()]
    invalid = [None, [], [None] + [1] * 5, [2**62] * 6, [1, 2], [1] * 5000]
    df = table(
        spark, valid + invalid, [*range(300), 0, None, *range(400, 406)]
    ).repartition(3)
    actual = whitening_report(df, n_components=4).collect()

    scaled_centred = 302 * np.array(valid, object) - np.array(valid, object).sum(axis=0)
    centred = scaled_centred.astype(float) / 302
    variances, components = np.linalg.eigh(centred.T @ centred / 302)
    components *= np.sign([max(column, key=abs) for column in components.T])
    whitened = centred @ components / np.sqrt(variances)
    assert len(actual) == 4 * 302 and {row.component for row in actual} == {1, 2, 3, 4}
    for row in actual:
        index = 1 if row.vec_id is None else row.vec_id
        assert (row.n, row.deviation) == (302, (scaled_centred[index] ** 2).sum())
        assert row.whitened == pytest.approx(whitened[index, -row.component], abs=1e-10)
        assert row.explained == pytest.approx(
            variances[-row.component] / variances.sum(), 1e-12
        )
        assert row.identity_error < 1e-12


def test_equal_variance_components_are_orthogonal_and_zero_variance_ones_are_dropped(
    spark,
):
    vectors = [[a, b, c, 7, -3] for a in (0, 2) for b in (0, 2) for c in (0, 2)]
    df = table(spark, vectors)
    model = fit_whitening(df, 32)
    assert model.variances.tolist() == [1, 1, 1] and model.identity_error(df) < 1e-14
    assert model.identity_error(table(spark, vectors[:4])) > 0.3
    assert model.transform(df).first()["count"] == "mine"


def test_deviation_is_null_on_bigint_overflow(spark):
    actual = whitening_report(table(spark, [[-(2**40)], [0], [2**40]])).collect()
    assert [row.deviation for row in actual] == [None, 0, None]
    assert [row.whitened for row in actual] == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])


@pytest.mark.parametrize("vectors", [[], [None], [[4, 5]] * 3])
def test_input_without_variance_returns_no_rows(spark, vectors):
    assert whitening_report(table(spark, vectors)).collect() == []


def test_quantisation_rounds_down_and_maps_unrepresentable_values_to_null(spark):
    df = local_table(
        spark, [([0.3, -0.3, NAN, -INF, 1e30, None],), (None,)], "e array<float>"
    )
    actual = df.select(quantise_embedding(col("e"), 64)).collect()
    assert [row[0] for row in actual] == [[19, -20, None, None, None, None], None]
