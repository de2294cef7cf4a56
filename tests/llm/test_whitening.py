import numpy as np
import pytest

from housefeed.llm.contour import leading_eigenpairs
from housefeed.llm.whitening import whitened

COLUMNS = "vec_id long, embedding array<float>, n int, whitened string"


def frame(spark, vectors, parts=5):
    return spark.createDataFrame([(i, v, 0, "clash") for i, v in enumerate(vectors)], COLUMNS).repartition(parts)


@pytest.mark.parametrize(("values", "wanted"), [
    ([9.0, 4.0, 1.0], 2), ([5.0] * 20 + [3.0] * 20 + [0.0] * 10, 32), ([1.0] * 40, 32), ([2.0], 5), ([0.0, 0.0], 5),
    (list(np.geomspace(1, 1e-6, 50)), 50)])
def test_eigenpairs_of_known_matrices(values, wanted):
    axes = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values), len(values))))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, wanted)
    expected = sorted((v for v in values if v > 0), reverse=True)[:wanted]
    assert np.allclose(found, expected, rtol=1e-8, atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_whitening_matches_a_dense_solution(spark):
    """Made-up vectors far from the origin, with unusable ones among them."""
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40)) + 50 * np.arange(40)).astype(np.float32)
    good = np.vstack([good, good[:3]])
    odd = [None, [], [1.0] * 39, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [None] + [0.0] * 39]
    rows = whitened(frame(spark, [*good.tolist(), *odd])).toPandas()
    assert len(rows) == 303 * 32 and set(rows.n) == {303}

    x = np.floor(64 * good.astype(float)).astype(np.int64) + 1_000_000
    exact = [sum((303 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0), strict=True)) for v in x]
    assert rows.groupby("vec_id").deviation.agg(["min", "max"]).to_numpy().tolist() == [[e, e] for e in exact]
    covariance = np.cov(x.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    explained = rows.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values[:32] / np.trace(covariance), rtol=1e-9)
    table = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(table.T, bias=True), np.eye(32), atol=1e-9) and rows.identity_error.max() < 1e-9
    axes = np.linalg.lstsq((x - x.mean(axis=0)).astype(float), table * np.sqrt(values[:32]), rcond=None)[0]
    assert np.allclose(covariance @ axes, axes * values[:32], atol=1e-6 * values[0])


def test_the_deal_of_rows_changes_nothing(spark):
    vectors = np.random.default_rng(1).standard_normal((200, 8)).tolist()
    one, many = (sorted(tuple(r) for r in whitened(frame(spark, vectors, n)).collect()) for n in (1, 9))
    assert [r[:4] for r in one] == [r[:4] for r in many]
    assert np.allclose([r[4:] for r in one], [r[4:] for r in many], atol=1e-12)


def test_vectors_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        assert whitened(frame(spark, vectors)).count() == 0
