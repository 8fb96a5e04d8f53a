"""Test whitening against exact Python integer matrix products and a reference SVD."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlink.llm.bit_slices import compute_gram_matrix, aggregate_gram_matrix
from rosterlink.llm.queries import whitened_embeddings
from rosterlink.llm.whitening import fit_whitening, quantize_embeddings, whiten
from tests.llm.corpora import create_df, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows


def embeddings(spark, rows):
    return create_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def reference_gram_matrix(rows):
    augmented = np.insert(rows, 0, 1, axis=1).astype(object)
    return (augmented.T @ augmented).tolist()


@pytest.mark.parametrize("count", [1, 63, 64, 200])
@pytest.mark.parametrize(
    "low, high", [(5, 6), (-40, 40), (10**6, 10**6 + 99), (-(2**63), 2**63)]
)
def test_bit_sliced_gram_matrix_is_exact(count, low, high):
    rows = np.random.default_rng(count).integers(low, high, (count, 5))
    assert compute_gram_matrix(rows).tolist() == reference_gram_matrix(rows)


def test_gram_matrix_aggregates_across_partitions_without_int64_overflow(spark):
    rows = np.random.default_rng(0).integers(-(2**61), 2**61, (30_000, 3))
    vectors_df = create_df(spark, zip(rows.tolist()), vector=pa.list_(pa.int64()))
    assert aggregate_gram_matrix(vectors_df, 3).tolist() == reference_gram_matrix(rows)


def test_query_matches_svd_of_centered_rows(spark, data_folder):
    table = pq.read_table(f"{data_folder}/sf0.01/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    unique_rows = np.unique(x, axis=0)
    n = len(unique_rows)
    mean = unique_rows.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(unique_rows - mean, full_matrices=False)
    expected = ((x - mean) @ axes.T / singular_values * n**0.5)[:, :16]

    actual_df = whitened_embeddings(spark, f"{data_folder}/sf0.01").orderBy(
        "vec_id", "component"
    )
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 2,
        *["double"] * 3,
    ]
    ids, component, count, deviation, whitened, explained, error = (
        column.to_numpy().reshape(-1, 16) for column in actual_df.toArrow().columns
    )
    assert (ids.T == table["vec_id"].to_numpy()).all() and (
        component == range(1, 17)
    ).all()
    assert (count == n).all() and (
        deviation.T == ((n * x - unique_rows.sum(0)) ** 2).sum(1)
    ).all()
    assert np.allclose(
        whitened, expected * np.sign((whitened * expected).sum(0)), atol=1e-8
    )
    assert np.allclose(
        explained, singular_values[:16] ** 2 / (singular_values**2).sum(), rtol=1e-9
    )
    assert len(np.unique(error)) == 1 and 0 < error[0, 0] < 1e-12


def test_model_is_invariant_to_duplicates_and_large_offset(spark):
    rows = np.random.default_rng(1).normal(size=(300, 6)) @ np.triu(np.ones((6, 6)))
    records = list(enumerate(rows.tolist()))
    model = fit_whitening(quantize_embeddings(embeddings(spark, records)), components=4)
    shifted_df = quantize_embeddings(
        embeddings(spark, records + records[:1] * 150).repartition(5), offset=10**17
    )
    shifted_model = fit_whitening(shifted_df, components=4)
    assert shifted_model.n == 300 and (shifted_model.axes == model.axes).all()
    whitened = np.array(
        list(
            dict(
                collect_rows(whiten(shifted_df, shifted_model).drop("deviation"))
            ).values()
        )
    )
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-10)


def test_handles_edge_case_rows_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 5_000,
        [1.0, None],
        [np.nan, 1],
        [1, -np.inf],
        [1e300, 0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (1, [0, 0]),
        (1, [0, 0]),
        (None, [3, 4]),
    ]
    input_df = with_clashing_columns(embeddings(spark, rows)).selectExpr(
        "*", "1 AS vector"
    )
    vectors_df = quantize_embeddings(input_df, scale=1)
    model = fit_whitening(vectors_df)
    assert model.n == 2 and model.explained == pytest.approx([1])
    actual_df = whiten(vectors_df, model).selectExpr(
        "vec_id", "explode(whitened)", "deviation"
    )
    assert_rows_equal(actual_df, [(1, -1.0, 25), (1, -1.0, 25), (None, 1.0, 25)])


def test_whitens_tied_variances_and_returns_null_deviation_on_int64_overflow(spark):
    rows = [[0, 0], [2e9, 0], [-2e9, 0], [0, 2e9], [0, -2e9]]
    vectors_df = quantize_embeddings(embeddings(spark, enumerate(rows)), scale=1)
    model = fit_whitening(vectors_df)
    assert model.explained.tolist() == [0.5, 0.5] and model.identity_error < 1e-12
    assert_rows_equal(
        whiten(vectors_df, model).drop("whitened"), enumerate([0, *[None] * 4])
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 2]), (2, [0.5, 2])]])
def test_zero_variance_returns_no_components(spark, rows):
    vectors_df = quantize_embeddings(embeddings(spark, rows))
    expected = [(vec_id, [], 0) for vec_id, vector in rows if vector]
    assert_rows_equal(whiten(vectors_df, fit_whitening(vectors_df)), expected)
