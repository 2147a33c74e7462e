"""Numbers that jobs report, against NumPy and DuckDB on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import duck
from tabfit.operators.models import fit_persisted, linear
from tabfit.plans import campaign, sparse
from tabfit.sources.libsvm import parse_libsvm_lines, sparse_vectors, vector_width

IN_TRAINING = "CAST('0x' || substr(md5('12345:' || tract_id), 1, 8) AS BIGINT) / 4294967296.0 < 0.7"


def _design(x):
    return np.hstack([np.ones((len(x), 1)), x])


def test_campaign_coefficients_with_a_finite_optimum(spark, medium_dir):
    rows = campaign.campaign_complete_rows(spark, medium_dir).toPandas()
    y, blocks, terms, bounded = rows.label.to_numpy(), [], [], []
    for c in campaign.CATEGORICAL:
        counts = rows[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]
        # A value that occurs with one class only has no finite term, and moves its feature's other terms.
        both = (rows.groupby(c).label.nunique() == 2).all()
        for v in order:
            blocks.append((rows[c] == v).to_numpy(float))
            terms.append(f"{c}={v}")
            bounded.append(both)
    for c in campaign.NUMERICAL:
        blocks.append(rows[c].to_numpy(float))
        terms.append(c)
        bounded.append(True)
    x = np.stack(blocks, axis=1)
    spread = x.std(0)
    z, w = _design((x - x.mean(0)) / spread), np.zeros(len(terms) + 1)
    for _ in range(20):
        p = 1 / (1 + np.exp(-z @ w))
        w += np.linalg.lstsq((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p), rcond=None)[0]
    got = {r.term: r.coefficient for r in campaign.campaign_logistic_coefficients(spark, medium_dir).collect()}
    assert set(got) == {"intercept", *terms}
    assert sum(bounded) > 20
    for term, value, finite in zip(terms, w[1:] / spread, bounded):
        if finite:
            assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6), term


def test_deep_network_holdout_counts_every_test_row(spark, small_dir):
    cells = campaign.campaign_deep_mlp_holdout(spark, small_dir).collect()
    known = campaign.campaign_logistic_holdout(spark, small_dir).first().test_rows
    assert sum(c.n for c in cells) == cells[0].test_rows == known
    right = sum(c.n for c in cells if c.actual == c.predicted)
    assert cells[0].accuracy == pytest.approx(right / known)


def test_parsed_samples_hold_every_well_formed_entry(spark, medium_dir):
    want = set()
    for key, line in duck(medium_dir).execute("SELECT sample_id, line FROM sparse_samples").fetchall():
        try:
            label, *entries = line.split()
            pairs = [(int(i) - 1, float(v)) for i, v in (e.split(":") for e in entries)]
            float(label)
        except ValueError:
            continue
        if all(i >= 0 for i, _ in pairs):
            want |= {(key, float(label), i, v) for i, v in pairs or [(None, None)]}
    assert {tuple(r) for r in sparse.sparse_samples_parsed(spark, medium_dir).collect()} == want


def test_wide_sparse_samples_stay_sparse_and_can_be_fitted(spark, tmp_path):
    # Made-up lines: the label is 1 + 2x, with x at index 1,000 or 5,000 of the wide vector.
    lines = [(i, f"{1 + 2 * i} {5000 if i else 1000}:{i}") for i in range(12)]
    parsed = parse_libsvm_lines(spark.createDataFrame([*lines, (12, "broken")], "sample_id long, line string"))
    rows = sparse_vectors(parsed, vector_width(parsed), str(tmp_path / "rows"))
    vectors = {r.sample_id: r.features for r in rows.collect()}
    assert len(vectors) == 12
    assert vectors[3].size == 5000 and dict(zip(vectors[3].indices, vectors[3].values)) == {4999: 3.0}
    model = fit_persisted(linear(), rows)
    assert model.intercept == pytest.approx(1, abs=1e-4)
    assert model.coefficients[4999] == pytest.approx(2, abs=1e-4)
