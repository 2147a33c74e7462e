"""Profiles, category indices, scaling and PCA against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import duck
from tabfit.operators.features import category_indices
from tabfit.plans import campaign, measures
from tabfit.sources.tables import CELL_MEASURE_COLUMNS


def test_campaign_profile_matches_duckdb(spark, odd_dir):
    got = {r.column: r for r in campaign.campaign_column_profile(spark, odd_dir).collect()}
    con = duck(odd_dir)
    assert len(got) == 20
    for col in ("age", "balance", "contact_id", "duration"):
        cnt, mean, sd, lo, hi = con.execute(
            f"SELECT count({col}), avg({col}), stddev_samp({col}), min({col}), max({col}) FROM campaign_contacts"
        ).fetchall()[0]
        r = got[col]
        assert r["count"] == cnt
        assert r.mean == pytest.approx(mean, rel=1e-9)
        assert r.stddev == pytest.approx(sd, rel=1e-6)
        assert (r.min, r.max) == (float(lo), float(hi))
    lo, hi = con.execute("SELECT min(job), max(job) FROM campaign_contacts").fetchall()[0]
    assert (got["job"].min_text, got["job"].max_text) == (lo, hi)


def test_category_ties_break_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    got = {r.value: (r.frequency, r.idx) for r in category_indices(df, ["v"]).collect()}
    assert got == {"c": (2, 0), "a": (1, 1), "b": (1, 2)}


def test_feature_vectors_follow_indices(spark, small_dir):
    idx = {(r.feature, r.value): r.idx for r in campaign.campaign_category_indices(spark, small_dir).collect()}
    widths = {f: sum(1 for k in idx if k[0] == f) - 1 for f in campaign.CATEGORICAL}
    vecs = campaign.campaign_feature_vectors(spark, small_dir).toPandas()
    rows = campaign.campaign_complete_rows(spark, small_dir).toPandas()
    assert len(vecs) == len(rows)
    width = 10 + sum(widths.values())
    assert vecs.features.map(len).eq(width).all()
    first = rows.iloc[0]
    match = vecs[vecs.contact_id == first.contact_id].features.iloc[0]
    pos = 0
    for f in campaign.CATEGORICAL:
        block = match[pos:pos + widths[f]]
        i = idx[(f, first[f])]
        assert list(block) == [1.0 if j == i else 0.0 for j in range(widths[f])]
        pos += widths[f]
    assert list(match[pos:]) == [float(first[c]) for c in campaign.NUMERICAL]


def _scaled_numpy(data_dir):
    cols = ", ".join(CELL_MEASURE_COLUMNS)
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in CELL_MEASURE_COLUMNS)
    rows = duck(data_dir).execute(f"SELECT sample_id, {cols} FROM cell_measures WHERE {cond} ORDER BY sample_id").fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1:] for r in rows], dtype=float)
    s = x.std(0, ddof=1)
    z = np.where(s > 0, x / np.where(s > 0, s, 1), 0.0)
    return ids, z


def test_scaled_measures_match_numpy(spark, medium_dir):
    ids, z = _scaled_numpy(medium_dir)
    got = measures.measures_scaled_features(spark, medium_dir).orderBy("sample_id").toPandas()
    assert (got.sample_id.to_numpy() == ids).all()
    np.testing.assert_allclose(np.array(got.scaled.tolist()), z, rtol=1e-9)


def test_pca_matches_numpy(spark, medium_dir):
    ids, z = _scaled_numpy(medium_dir)
    cov = np.cov(z, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        first = next(v for v in vecs[:, j] if abs(v) > 1e-9)
        if first < 0:
            vecs[:, j] = -vecs[:, j]
    comps = measures.measures_pca_components(spark, medium_dir).toPandas()
    for k in range(4):
        part = comps[comps.component == k + 1].set_index("measure").loc[list(CELL_MEASURE_COLUMNS)]
        np.testing.assert_allclose(part.loading.to_numpy(), vecs[:, k], rtol=1e-6, atol=1e-9)
        assert part.variance_share.iloc[0] == pytest.approx(vals[k] / vals.sum(), rel=1e-6)
    scores = measures.measures_scaled_pca(spark, medium_dir).orderBy("sample_id").toPandas()
    want = z @ vecs[:, :4]
    np.testing.assert_allclose(scores[["pc1", "pc2", "pc3", "pc4"]].to_numpy(), want, rtol=1e-6, atol=1e-9)
