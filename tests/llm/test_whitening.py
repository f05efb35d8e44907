"""Whitened vectors against numpy's eigenvectors, and on rows that vary in few directions."""

import numpy as np

from headway.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string"


def whitened(spark, vectors, **options):
    rows = [(i, None if v is None else [int(c) for c in v], "own") for i, v in enumerate(vectors)]
    return whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).toPandas()


def test_equals_eigenvectors_of_the_distinct_rows(spark):
    pick = np.random.default_rng(5)
    distinct = np.unique((pick.standard_normal((300, 9)) * [90, 50, 50, 30, 20, 9, 5, 2, 1] + 7).round(), axis=0)
    vectors = [*distinct, *[distinct[0]] * 150, None, [], [1, 2]]
    got = whitened(spark, vectors)
    assert len(got) == 4 * (len(distinct) + 150) and got["identity_error"].max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for k in range(1, 5):
        rows = got[got["component"] == k].set_index("vec_id")
        want = (distinct - distinct.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        found = rows["whitened"].loc[range(len(distinct))].to_numpy()
        assert np.abs(found * np.sign(found @ want) - want).max() < 1e-9
        assert abs(rows["explained"].iloc[0] - values[-k] / values.sum()) < 1e-12
    spread = (len(distinct) * distinct - distinct.sum(axis=0)) ** 2
    first = got[got["component"] == 1].set_index("vec_id")["deviation"]
    assert first.loc[range(len(distinct))].tolist() == spread.sum(axis=1).astype(int).tolist()


def test_equal_eigenvalues_are_all_found(spark):
    axes = 10 * np.eye(6, dtype=int)
    got = whitened(spark, [*axes, *-axes])
    assert sorted(got["component"].unique()) == [1, 2, 3, 4]
    assert np.allclose(got["explained"], 1 / 6) and got["identity_error"].max() < 1e-9


def test_few_directions(spark):
    line = whitened(spark, [[i, 2 * i, 0] for i in range(5)])
    assert set(line["component"]) == {1} and np.allclose(line["explained"], 1)
    assert whitened(spark, [[3, 4]] * 6).empty
    assert whitened(spark, [None, []]).empty and whitened(spark, []).empty
