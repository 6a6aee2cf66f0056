"""Nearest neighbours and whitening against numpy, on vectors made up for the tests, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemflow.llm.neighbours import nearest
from itemflow.llm.vectors import is_finite
from itemflow.llm.whitening import fit_whitening, whiten, whole_steps

KIND = "vec_id long, embedding array<double>, query string, list int, x int"


def vectors(spark, rows: dict | list):
    rows = rows.items() if isinstance(rows, dict) else rows
    listed = [(i, None if v is None else [None if c is None else float(c) for c in v], "q", 1, 2) for i, v in rows]
    return spark.createDataFrame(listed, KIND).repartition(3)


def true_neighbours(rows: dict, query: int, k: int) -> list[tuple]:
    others = [(-sum(a * b for a, b in zip(v, rows[query])), i) for i, v in rows.items() if i != query]
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(others)[:k])]


def answers(found) -> dict[int, list[tuple]]:
    by_query = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return by_query


def test_neighbours_of_odd_rows(spark):
    # Small whole numbers, so that inner products are exact and many are equal; a third of the rows are one vector.
    rng = np.random.default_rng(2)
    rows = {i: [3, 1, 0] if i % 3 == 0 else rng.integers(-3, 4, 3).tolist() for i in range(90)}
    rows = {i: v for i, v in rows.items() if any(v)}
    odd = [(90, None), (95, []), (100, [0, 0, 0]), (105, [1, None, 2]), (110, [np.nan, 1, 1]), (115, [np.inf, 1, 1])]
    odd += [(None, [1, 1, 1]), (120, [1, 2]), (0, rows[0])]
    found = nearest(vectors(spark, [*rows.items(), *odd]), F.col("vec_id") % 5 == 0, 7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert answers(found) == {i: true_neighbours(rows, i, 7) for i in rows if i % 5 == 0}


def test_fewer_vectors_than_asked_for(spark):
    rows = {0: [1, 0], 5: [0, 2], 7: [1, 1]}
    assert answers(nearest(vectors(spark, rows), F.col("vec_id") % 5 == 0, 20)) == {
        i: true_neighbours(rows, i, 20) for i in (0, 5)
    }
    assert nearest(vectors(spark, {0: [1, 0]}), F.lit(True)).count() == 0
    assert nearest(vectors(spark, {0: None}), F.lit(True)).count() == 0


def test_most_neighbours_are_found_in_many_lists(spark):
    rng = np.random.default_rng(4)
    # Lengths differ, and one tight group is smaller than the number of neighbours asked for.
    x = rng.normal(size=(6000, 12)) * rng.uniform(0.5, 2, size=(6000, 1))
    x[:8] = [9] * 12 + rng.normal(size=(8, 12)) * 1e-3
    found = answers(nearest(vectors(spark, dict(enumerate(x.tolist()))), F.col("vec_id") % 20 == 0, 10))
    scores = x[::20] @ x.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    top = np.argsort(-scores, axis=1)[:, :10]
    hits = [len({i for _, i, _ in found[20 * q]} & set(top[q].tolist())) for q in range(300)]
    assert all(len(rows) == 10 for rows in found.values()) and len(found) == 300
    assert np.mean(hits) >= 9


@pytest.mark.parametrize("scale", [1, 10**7])
def test_whitening_equals_eigenvectors(spark, scale):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1] * 20 + 1000).round().astype(int) * scale
    x[:, 5] = x[:, 0] - x[:, 1]
    x[100:200] = x[0]
    rows = spark.createDataFrame([(i, v, "a") for i, v in enumerate(x.tolist())], "vec_id int, x array<long>, whitened string")
    model = fit_whitening(rows.unionByName(spark.createDataFrame([(900, None, "a"), (901, [1, 2], "b")], rows.schema)))
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    found = {r.vec_id: r for r in whiten(rows, model).collect()}
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-8)
    assert model.n == n == 200 and model.identity_error < 1e-10
    assert np.allclose(model.variances / model.total_variance, values / np.trace(covariance))
    for i in (0, 7, 299):
        exact = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert found[i].deviation == (exact if exact < 2**63 else None)


def test_whitening_of_odd_rows(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [np.nan, 1]), (4, [None, 1]), (5, []), (1, [0.5, -0.001])]
    points = vectors(spark, rows).where(is_finite("embedding")).select("vec_id", whole_steps("embedding").alias("x"))
    model = fit_whitening(points)
    # A single distinct vector has no variance.
    assert [tuple(r) for r in whiten(points, model).collect()] == [(1, [128, -1], [None, None], 0)] * 2
    assert fit_whitening(points.limit(0)) is None and whiten(points, None).count() == 0


def test_fitting_runs_as_many_jobs_for_any_number_of_partitions(spark):
    points = spark.range(50).select(F.array("id", F.col("id") * F.col("id") % 7).alias("x"))
    settings = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    kept = {name: spark.conf.get(name) for name in settings}
    jobs = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (2, 12):
            group = f"whitening over {partitions} partitions"
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.sparkContext.setJobGroup(group, group)
            assert fit_whitening(points).n == 50
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext.setLocalProperty("spark.job.description", None)
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert 0 < jobs[1] == jobs[0]
