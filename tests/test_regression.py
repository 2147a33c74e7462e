"""Least squares, elastic net and fit reports against NumPy on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import duck
from tabfit.plans import listings, shoppers, sparse


def _complete(data_dir, table, label, features):
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in [label, *features])
    rows = duck(data_dir).execute(f"SELECT {label}, {', '.join(features)} FROM {table} WHERE {cond}").fetchall()
    arr = np.array(rows, dtype=float)
    return arr[:, 1:], arr[:, 0]


def _lstsq(x, y):
    design = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    return coef


def test_listing_summary_matches_numpy(spark, medium_dir):
    x, y = _complete(medium_dir, "area_listings", "price", list(listings.FEATURES))
    coef = _lstsq(x, y)
    resid = y - np.hstack([np.ones((len(x), 1)), x]) @ coef
    mse = float(np.mean(resid**2))
    want = {"intercept": coef[0], **dict(zip(listings.FEATURES, coef[1:]))}
    want.update(rows=len(y), mse=mse, rmse=mse**0.5, r2=1 - resid @ resid / np.sum((y - y.mean()) ** 2))
    got = {r.term: r.value for r in listings.listing_training_summary(spark, medium_dir).collect()}
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-6), term


def test_listing_residuals_uncorrelated_with_features(spark, medium_dir):
    pdf = listings.listing_price_residuals(spark, medium_dir).toPandas()
    feats = listings.listing_complete_rows(spark, medium_dir).toPandas()
    merged = pdf.merge(feats, on="listing_id")
    for f in listings.FEATURES:
        corr = np.corrcoef(merged[f], merged.residual)[0, 1]
        assert abs(corr) < 1e-6, f


def test_shopper_report_and_residuals_agree(spark, medium_dir):
    report = {r.term: r.value for r in shoppers.shopper_spend_fit_report(spark, medium_dir).collect()}
    res = shoppers.shopper_spend_residuals(spark, medium_dir).toPandas()
    assert 0.0 <= report["r2"] <= 1.0
    assert float(np.mean(res.residual**2)) == pytest.approx(report["mse"], rel=1e-9)
    assert report["rmse"] == pytest.approx(report["mse"] ** 0.5, rel=1e-12)
    x, y = _complete(medium_dir, "shopper_spend", "yearly_amount_spent", list(shoppers.FEATURES))
    coef = _lstsq(x, y)
    assert report["intercept"] == pytest.approx(coef[0], rel=1e-6)


def test_label_among_features_is_refused(spark, medium_dir):
    with pytest.raises(ValueError, match="also listed as a feature"):
        shoppers.shopper_spend_fit_report(
            spark, medium_dir, features=[*shoppers.FEATURES, "yearly_amount_spent"]
        )


def _sparse_matrix(spark, data_dir):
    rows, width = sparse.sparse_design(spark, data_dir)
    pdf = rows.toPandas()
    x = np.array([v.toArray() for v in pdf.features])
    return x, pdf.label.to_numpy(), width


def test_sparse_ols_matches_numpy(spark, medium_dir):
    x, y, width = _sparse_matrix(spark, medium_dir)
    design = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r.term: r.coefficient for r in sparse.sparse_ols_fit(spark, medium_dir).collect()}
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-8)
    for j in range(width):
        want = 0.0 if x[:, j].std() == 0 else coef[j + 1]
        assert got[str(j)] == pytest.approx(want, rel=1e-6, abs=1e-8), j


def _elastic_net(x, y, lam, alpha):
    """Coordinate descent on 0.5 w'Cw - c'w + lam(alpha sum s|w| + (1-alpha)/(2 sy) sum s^2 w^2)."""
    xc = x - x.mean(0)
    yc = y - y.mean()
    n = len(y)
    cov = xc.T @ xc / n
    cxy = xc.T @ yc / n
    s = x.std(0)
    sy = y.std()
    w = np.zeros(x.shape[1])
    for _ in range(5000):
        old = w.copy()
        for j in range(len(w)):
            if s[j] == 0:
                w[j] = 0.0
                continue
            r = cxy[j] - cov[j] @ w + cov[j, j] * w[j]
            thr = lam * alpha * s[j]
            w[j] = np.sign(r) * max(abs(r) - thr, 0.0) / (cov[j, j] + lam * (1 - alpha) * s[j] ** 2 / sy)
        if np.max(np.abs(w - old)) < 1e-13:
            break
    return y.mean() - w @ x.mean(0), w


def test_sparse_penalised_matches_objective(spark, medium_dir):
    x, y, width = _sparse_matrix(spark, medium_dir)
    intercept, w = _elastic_net(x, y, 0.1, 0.5)
    got = {r.term: r.coefficient for r in sparse.sparse_penalised_fit(spark, medium_dir).collect()}
    assert got["intercept"] == pytest.approx(intercept, rel=1e-4, abs=1e-6)
    for j in range(width):
        assert got[str(j)] == pytest.approx(w[j], rel=1e-4, abs=1e-6), j


def test_grid_scores_and_tuned_predictions(spark, medium_dir):
    grid = sparse.sparse_grid_scores(spark, medium_dir).orderBy("grid_order").collect()
    assert [g.grid_order for g in grid] == list(range(1, 13))
    assert [(g.reg_param, g.fit_intercept, g.elastic_net) for g in grid[:3]] == [
        (0.1, True, 0.0), (0.1, True, 0.5), (0.1, True, 1.0),
    ]
    assert sum(g.chosen for g in grid) == 1
    best = min(grid, key=lambda g: (g.validation_rmse, g.grid_order))
    assert best.chosen
    assert all(np.isfinite(g.validation_rmse) and g.validation_rmse > 0 for g in grid)

    pred = sparse.sparse_tuned_regression(spark, medium_dir).toPandas()
    rows, _ = sparse.sparse_design(spark, medium_dir)
    n = rows.count()
    assert len(pred) > 0
    rmse = float(np.sqrt(np.mean((pred.label - pred.prediction) ** 2)))
    assert rmse <= 0.25 * pred.label.std(ddof=0)
    assert abs(len(pred) - 0.1 * n) <= 4 * np.sqrt(0.09 * n)


def test_constant_features_get_zero(spark):
    from tabfit.operators.features import columns_to_vector
    from tabfit.operators.models import linear

    # Made-up rows: y = 1 + 2a exactly, b is always zero and c always 5.
    rows = [(float(a), 0.0, 5.0, 1.0 + 2.0 * a) for a in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    data = df.withColumn("features", columns_to_vector(["a", "b", "c"]))
    model = linear().fit(data)
    assert model.intercept == pytest.approx(1.0, abs=1e-9)
    assert list(model.coefficients.toArray()) == pytest.approx([2.0, 0.0, 0.0], abs=1e-9)
