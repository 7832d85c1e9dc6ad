"""Tests for the spectrum-slicing eigensolver against dense solvers, and for whitening of edge-case vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmill.llm import queries
from panelmill.llm.spectrum import Tridiagonal, leading_eigenpairs, tridiagonalize
from panelmill.llm.whitening import fit_whitening, identity_error, whiten
from panelmill.storage.scratch import create_local_df
from tests.llm import brute_force
from tests.support.expected import assert_same_rows

SPECTRA = st.lists(
    st.sampled_from([0, 1e-9, 1e-4, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-8, 2, 2.5]),
    min_size=1,
    max_size=24,
)


def make_matrix_with_spectrum(eigenvalues, seed: int = 0) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    return rotation * eigenvalues @ rotation.T


def assert_eigenpairs(matrix: np.ndarray) -> None:
    expected = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = leading_eigenpairs(matrix, len(matrix))
    tolerance = 3e-14 * np.trace(matrix)
    np.testing.assert_allclose(
        values, expected[expected > 1e-12 * np.trace(matrix)], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        vectors @ matrix, values[:, None] * vectors, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        vectors @ vectors.T, np.eye(len(values)), rtol=0, atol=1e-13
    )


def run_whitening_query(spark, folder, vectors: list):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicting_columns = {
        name: pa.nulls(len(vectors), pa.string())
        for name in ("x", "n", "whitened", "place")
    }
    pq.write_table(
        pa.table(columns | conflicting_columns), folder / "embeddings.parquet"
    )
    return queries.whitened_embeddings(spark, str(folder))


@settings(max_examples=100, deadline=None)
@given(SPECTRA, st.integers(0, 1000), st.sampled_from([1e-200, 1, 1e200]))
def test_eigenpairs_are_ordered_correctly_with_ties_clusters_and_zeros(
    spectrum, seed, scale
):
    assert_eigenpairs(make_matrix_with_spectrum(spectrum, seed) * scale)
    assert_eigenpairs(np.diag(spectrum) * float(scale))


def test_resolves_nearly_equal_eigenvalues_of_wilkinson_matrix():
    assert_eigenpairs(
        np.diag(np.abs(np.arange(-10, 11)) + 2.0) + np.eye(21, k=1) + np.eye(21, k=-1)
    )


def test_inertia_counts_eigenvalues_above_shift():
    spectrum = np.linspace(0.01, 0.2, 20)
    matrix, _ = tridiagonalize(make_matrix_with_spectrum(spectrum))
    for shift in [*(spectrum - 1e-12), *(spectrum + 1e-12), *matrix.diagonal]:
        assert matrix.count_above(float(shift)) == (spectrum > shift).sum()


def test_isolated_eigenvalues_converge_in_few_solves(monkeypatch):
    shifts, original_solve = [], Tridiagonal.solve
    monkeypatch.setattr(
        Tridiagonal,
        "solve",
        lambda *args: shifts.append(args[1]) or original_solve(*args),
    )
    leading_eigenpairs(np.cov(np.random.default_rng(1).standard_normal((200, 900))), 8)
    assert len(shifts) <= 6 * 8


def test_drops_invalid_vectors_and_whitens_rank_deficient_input(spark, tmp_path):
    rng = np.random.default_rng(2)
    valid = (
        rng.integers(-50, 50, (60, 3)) @ rng.integers(-5, 5, (3, 10)) / 1024 + 900
    ).tolist()
    valid += [valid[0]] * 30
    invalid = [
        None,
        [],
        *[
            [1.0] * 9 + [entry]
            for entry in (None, math.nan, math.inf, -math.inf, 1e300)
        ],
        [1.0, 2.0],
    ]
    actual = run_whitening_query(spark, tmp_path, valid + invalid).toArrow()
    assert set(actual["component"].to_pylist()) == {1, 2, 3}
    assert_same_rows(actual, brute_force.whitened(dict(enumerate(valid))), 1e-7)


@pytest.mark.parametrize(
    "vectors", [[], [None, [0.3, 0.7], [0.3, 0.7], [0.3, 0.7]]], ids=["empty", "equal"]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert run_whitening_query(spark, tmp_path, vectors).collect() == []


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    rows = (
        run_whitening_query(spark, tmp_path, [[7e15], [8e15]])
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.deviation, row.whitened) for row in rows] == [
        (None, pytest.approx(-1)),
        (None, pytest.approx(1)),
    ]


def test_full_rank_model_handles_large_offset_and_preserves_other_columns(spark):
    points = (
        np.random.default_rng(3).standard_normal((300, 5)) * [1000, 30, 1, 1, 0.05]
        + 1e8
    )
    rows = [
        (vec_id, point, "kept", "replaced")
        for vec_id, point in enumerate([*points.tolist(), None, [math.nan] * 5])
    ]
    vectors_df = create_local_df(
        spark,
        rows,
        "vec_id long, embedding array<double>, vector string, whitened string",
    )
    whitened_df = whiten(
        vectors_df, fit_whitening(vectors_df.repartition(4), n_components=99)
    )
    actual = whitened_df.toArrow()
    assert (
        actual.column_names == vectors_df.columns
        and actual["vector"].to_pylist() == ["kept"] * 300
    )
    np.testing.assert_allclose(
        np.cov(np.array(actual["whitened"].to_pylist()).T, bias=True),
        np.eye(5),
        atol=1e-6,
    )
    assert (
        identity_error(whitened_df)
        < 1e-6
        < 1e5
        < identity_error(vectors_df, "embedding")
    )
