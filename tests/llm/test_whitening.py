"""Whitening against plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.whitening import eigenvectors, fit_whitening, identity_error, usable_vectors, whitened

SPECTRA = {
    "spread": np.random.default_rng(1).random(48).tolist(), "repeated": [5, 5, 5, 2, 1, 1, 1e-3], "nearly equal": [1 + 1e-9 * i for i in range(20)] + [2] * 5,
    "without rank": [3, 1, 0, 0, 0], "zero": [0, 0, 0], "one": [7],
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_are_right_to_double_precision(name):
    values = np.sort(SPECTRA[name])[::-1]
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    exact = vectors.astype(np.longdouble)
    assert np.abs(found - values).max() < 1e-14 * max(1, values[0])
    assert np.abs(exact.T @ exact - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix.astype(np.longdouble) @ exact - exact * found).max() < 2e-15 * max(1, values[0])


def vectors(spark, rows: list):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "id long, v array<double>, whitened string").repartition(3)


def test_whitened_vectors_have_unit_covariance_far_from_zero(spark):
    data = np.random.default_rng(3).normal(size=(400, 6)) @ np.diag([9, 5, 5, 1, 0.1, 0.01]) + 1e6
    rows = vectors(spark, data.tolist())
    model = fit_whitening(rows, "v", components=4)
    got = np.array([r[0] for r in rows.orderBy("id").select(whitened(F.col("v"), model)).collect()])
    assert got.shape == (400, 4) and np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-8
    assert identity_error(rows.select(whitened(F.col("v"), model).alias("w")), "w") < 1e-8
    assert model.explained.sum() < 1 and (np.diff(model.eigenvalues) <= 0).all()


def test_odd_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0], [1.0, 2.0], [3.0, 5.0], [3.0, 5.0], [0.0, 9.0]]
    rows = usable_vectors(vectors(spark, odd), "v")
    assert {r["id"] for r in rows.collect()} == {6, 7, 8, 9} and rows.columns == ["id", "v", "whitened"]
    assert fit_whitening(rows, "v").count == 4


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([[1.0, 2.0]] * 3, []):
        found = usable_vectors(vectors(spark, rows), "v")
        assert len(fit_whitening(found, "v").eigenvalues) == 0
