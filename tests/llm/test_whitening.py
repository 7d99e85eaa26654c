"""Test whitening and its eigensolver against dense linear algebra reference results."""

import numpy as np
import pytest
from pyspark.sql.functions import get, lit

from chartlake.llm.eigenpairs import JacobiDavidsonConfig, minres
from chartlake.llm.whitening import fit_whitening, whiten
from tests.helpers import values
from tests.llm.samples import has_clashing_columns, with_clashing_columns

SPECTRA = {
    "flat": np.linspace(1, 0.5, 300),
    "steep": 10.0 ** -np.arange(60.0).clip(max=12) * np.linspace(1, 0.5, 60),
    "tied": np.repeat([3.0, 2.0, 1.0], [5, 20, 100]),
    "nearly tied": np.append(
        1 + 1e-9 * np.arange(14.0)[::-1], np.linspace(0.9, 0.1, 150)
    ),
    "low rank": np.append([4.0, 2.0, 1.0], np.zeros(80)),
    "narrow": np.array([2.0, 1.0]),
    "zero": np.zeros(30),
}


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def test_minres_solves_indefinite_systems_column_by_column():
    rng = np.random.default_rng(0)
    matrix, rhs, shifts = (
        rng.normal(size=(12, 12)),
        rng.normal(size=(12, 3)) * [1, 1, 0],
        np.array([0, 1.5, -2]),
    )
    matrix += matrix.T
    solutions = minres(lambda block: matrix @ block - block * shifts, rhs, 30)
    assert np.allclose(matrix @ solutions - solutions * shifts, rhs, atol=1e-10)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_in_a_bounded_subspace(name):
    spectrum, block_widths = SPECTRA[name], []
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[
        0
    ]
    data = np.sqrt(spectrum)[:, None] * rotation

    def multiply(block: np.ndarray) -> np.ndarray:
        block_widths.append(block.shape[1])
        return data.T @ (data @ block)

    eigenvalues, eigenvectors = JacobiDavidsonConfig(max_blocks=4).leading_pairs(
        multiply, len(spectrum), 12
    )
    assert eigenvalues == pytest.approx(
        spectrum[spectrum > 0][:12], rel=1e-9 if name == "steep" else 1e-13, abs=0
    )
    assert (
        np.abs(multiply(eigenvectors) - eigenvectors * eigenvalues).max(initial=0)
        <= 2e-14 * spectrum[0]
    )
    assert (
        np.allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-14
        )
        and max(block_widths) <= 4 * 16
    )


def test_eigensolver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError):
        JacobiDavidsonConfig(max_expansions=2).leading_pairs(
            lambda block: SPECTRA["flat"][:, None] * block, 300, 4
        )


def test_whitening_matches_dense_decomposition_with_large_offset(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("chartlake.llm.whitening.FAN_IN", 4)
    samples = np.random.default_rng(2).integers(-40, 40, size=(300, 18)).astype(float)
    embeddings_df = make_embeddings_df(
        spark, (np.vstack([samples, [samples[0]] * 150]) + 1e15).tolist()
    )
    model = fit_whitening(embeddings_df, 5)

    centred = samples - samples.mean(axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / 300)
    )
    expected = centred @ eigenvectors[:, :5] / np.sqrt(variances[:5])
    actual = np.array(
        [
            vector
            for _, vector in values(whiten(embeddings_df, model), "vec_id", "whitened")
        ]
    )
    assert model.count == 300 and model.identity_error < 1e-13
    assert model.explained == pytest.approx(variances[:5] / variances.sum(), rel=1e-13)
    assert np.allclose(
        actual[:300], expected * np.sign(actual[0] * expected[0]), rtol=0, atol=1e-11
    )
    assert np.allclose(actual[300:], actual[0], rtol=0, atol=1e-14)


@pytest.mark.parametrize("scale", [1.0, 1e300, 1e-300])
def test_excludes_invalid_vectors_and_zero_variance_components(spark, scale):
    collinear_vectors = [
        [scale, scale, 0.0],
        [3 * scale, scale, 0.0],
        [3 * scale, scale, -0.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.0],
        [float("nan"), 0.0, 0.0],
        [float("-inf"), 0.0, 0.0],
        [1.0, 2.0],
        [2.0, 1.0],
    ]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, invalid_vectors + collinear_vectors)
    ).withColumn("vector", lit("own"))
    model = fit_whitening(embeddings_df)
    rows = (
        whiten(embeddings_df.withColumn("whitened", lit(0)).coalesce(1), model)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.whitened for row in rows] == [None] * 7 + [
        pytest.approx([sign]) for sign in (-1, 1, 1)
    ]
    assert model.explained == pytest.approx([1])
    assert all(has_clashing_columns(row) and row.vector == "own" for row in rows)


def test_fit_includes_duplicates_when_distinct_is_false(spark):
    embeddings_df = make_embeddings_df(spark, [[0.0]] * 4 + [[5.0]])
    whitened = values(
        whiten(embeddings_df, fit_whitening(embeddings_df, distinct=False)),
        get("whitened", 0),
    )
    assert whitened == pytest.approx([-0.5] * 4 + [2])


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None, []], [None, None]), ([[1.0, 2.0]] * 2, [[], []])],
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    embeddings_df = make_embeddings_df(spark, vectors)
    assert (
        values(whiten(embeddings_df, fit_whitening(embeddings_df)), "whitened")
        == expected
    )
