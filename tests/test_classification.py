"""Logistic and neural classifiers: exact optimum, held-out laws, scoring laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabfit.operators import models, networks
from tabfit.operators.features import FeatureSpec
from tabfit.operators.models import fit_mlp_early_stopping, fit_persisted, logistic
from tabfit.plans import campaign


def _newton(x, y, iters=100):
    """Unpenalised logistic maximum likelihood with an intercept, by Newton steps."""
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p))
        w += step
        if np.abs(step).max() < 1e-12:
            break
    coef = w[1:] / sd
    return w[0] - coef @ mu, coef


def _check_confusion(rows, floor):
    n = sum(r.n for r in rows)
    total = rows[0].test_rows
    assert n == total > 0
    diag = sum(r.n for r in rows if r.actual == r.predicted)
    for r in rows:
        assert r.accuracy == pytest.approx(diag / total)
        assert r.test_rows == total
    assert {(r.actual, r.predicted) for r in rows} >= {(a, p) for a in (0, 1) for p in (0, 1)}
    majority = max(sum(r.n for r in rows if r.actual == c) for c in (0, 1)) / total
    assert rows[0].accuracy >= majority - floor


def test_campaign_logistic_holdout_laws(spark, small_dir):
    _check_confusion(campaign.campaign_logistic_holdout(spark, small_dir).collect(), 0.01)


def test_campaign_mlp_and_comparison_laws(spark, small_dir):
    _check_confusion(campaign.campaign_mlp_holdout(spark, small_dir).collect(), 0.005)
    rows = {r.model: r for r in campaign.campaign_model_comparison(spark, small_dir).collect()}
    assert set(rows) == {"logistic", "mlp"}
    lr, net = rows["logistic"], rows["mlp"]
    assert lr.test_rows == net.test_rows
    assert lr.tp + lr.fn == net.tp + net.fn
    for r in (lr, net):
        assert r.tp + r.fp + r.tn + r.fn == r.test_rows
        assert r.accuracy == pytest.approx((r.tp + r.tn) / r.test_rows)


def test_scores_are_laws_abiding(spark, small_dir):
    scores = campaign.campaign_score_contacts(spark, small_dir)
    pdf = scores.toPandas()
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability > 0.5).astype(int) == pdf.prediction).all()
    # Repeated input rows (same contact) get identical scores.
    spread = pdf.groupby("contact_id").probability.agg(lambda s: s.max() - s.min())
    assert (spread == 0).all()


def test_mlp_learns_what_a_linear_model_cannot(spark):
    # Made-up XOR-shaped clusters: the class depends on the sign of x * y.
    rng = np.random.default_rng(7)
    n = 2000
    xy = rng.uniform(-1, 1, size=(n, 2))
    label = ((xy[:, 0] * xy[:, 1]) > 0).astype(float)
    rows = [(i, float(label[i]), float(xy[i, 0]), float(xy[i, 1])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, label double, a double, b double")
    from tabfit.operators.features import columns_to_vector

    data = df.withColumn("features", columns_to_vector(["a", "b"]))
    net = fit_mlp_early_stopping(data, [2, 8, 2], key="id", max_iter=400)
    lin = fit_persisted(logistic(), data)

    def accuracy(model):
        out = model.transform(data).agg(F.avg((F.col("label") == F.col("prediction")).cast("double")))
        return out.first()[0]

    assert accuracy(net) > 0.9
    assert accuracy(lin) < 0.7


def test_rows_for_passes_are_spread_by_their_number(spark, monkeypatch):
    """However many rows there are, no task has to read many more than the limit."""
    monkeypatch.setattr(models, "PASS_ROWS", 1000)
    kept = models.spread_for_passes(spark.range(0, 50_000, 1, 2))
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 50_000 and max(sizes) <= 1100
    assert models.spread_for_passes(spark.range(0, 50_000, 1, 60)).rdd.getNumPartitions() == 60


def test_rows_for_passes_do_not_stay_in_one_of_many_partitions(spark, monkeypatch):
    """As in a file whose rows are one block, however many tasks read it."""
    monkeypatch.setattr(models, "PASS_ROWS", 1000)
    uneven = spark.range(0, 600_000, 1, 60).where("id < 10000 or id % 10000 = 0")
    sizes = [r["count"] for r in models.spread_for_passes(uneven).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_059 and max(sizes) <= 1100


def test_unseen_categories_are_left_out(spark):
    from tabfit.operators.models import classifier_pipeline

    spec = FeatureSpec(label="y", inputs=(("c", "category"), ("x", "numeric")), key="id")
    # Made-up rows; category 'z' appears only at scoring time.
    train = spark.createDataFrame(
        [(1, 0.0, "a", 1.0), (2, 1.0, "b", 2.0), (3, 0.0, "a", 0.5), (4, 1.0, "b", 3.0), (5, 1.0, "a", 2.5)],
        "id long, label double, c string, x double",
    )
    model = fit_persisted(classifier_pipeline(spec, logistic(max_iter=50)), train)
    new = spark.createDataFrame([(6, "z", 1.0), (7, "a", 1.0)], "id long, c string, x double")
    assert [r.id for r in model.transform(new).collect()] == [7]


def test_threshold_report_matches_brute_force(spark, small_dir):
    report = campaign.campaign_threshold_report(spark, small_dir).orderBy("threshold").collect()
    model = campaign.campaign_logistic_model(spark, small_dir)
    from tabfit.plans._common import probability_of_one

    pdf = model.transform(campaign._test_rows(spark, small_dir)).select(
        "label", probability_of_one().alias("p")
    ).toPandas()
    assert [r.threshold for r in report] == list(campaign.REPORT_THRESHOLDS)
    for r in report:
        hit = pdf.p > r.threshold
        assert r.tp == int((hit & (pdf.label == 1)).sum())
        assert r.fp == int((hit & (pdf.label == 0)).sum())
        assert r.tn == int((~hit & (pdf.label == 0)).sum())
        assert r.fn == int((~hit & (pdf.label == 1)).sum())
        assert r.tp + r.fp + r.tn + r.fn == r.test_rows == len(pdf)
    recalls = [r.recall for r in report]
    assert recalls == sorted(recalls, reverse=True)


def test_awkward_column_names(spark):
    from tabfit.operators.models import classifier_pipeline, coefficient_rows
    from tabfit.operators.prepare import complete_rows

    # Made-up rows whose column names hold dots and spaces, as CSV headers often do.
    df = spark.createDataFrame(
        [(1, 0.0, "a", 1.0), (2, 1.0, "b", 2.0), (3, 1.0, "a", 3.0), (4, 0.0, "b", 0.5), (5, 1.0, "a", 2.5)],
        "id long, y double, `cat.x` string, `Avg. Income` double",
    )
    spec = FeatureSpec(label="y", inputs=(("cat.x", "category"), ("Avg. Income", "numeric")), key="id")
    rows = complete_rows(df, "y", spec.features, key="id")
    assert rows.columns == ["id", "label", "cat.x", "Avg. Income"]
    model = fit_persisted(classifier_pipeline(spec, logistic(max_iter=20)), rows)
    terms = [t for t, _ in coefficient_rows(spec, model)]
    assert terms == ["intercept", "cat.x=a", "Avg. Income"]
    assert model.transform(rows).count() == 5


def test_networks_are_trained_in_few_passes(spark, monkeypatch):
    """A large table allows no full pass for each step, but every row has to count."""
    monkeypatch.setattr(networks, "ROUND_STEPS", 1)
    monkeypatch.setattr(networks, "FEWEST_ROWS", 5000)
    # Made-up rows: the class depends on the sign of a * b.
    rows = spark.range(40_000).select("id", (F.rand(1) * 2 - 1).alias("a"), (F.rand(2) * 2 - 1).alias("b"))
    rows = rows.withColumn("label", (F.col("a") * F.col("b") > 0).cast("double"))
    rows = rows.withColumn("features", array_to_vector(F.array("a", "b"))).cache()
    passes, seen = [], networks.training_rounds

    def counted(blocks, *args):
        assert blocks.select(F.sum(F.length("block"))).first()[0] >= 35_000 * 3 * 4
        for done, weights in seen(blocks, *args):
            passes.append(done)
            yield done, weights

    monkeypatch.setattr(models, "training_rounds", counted)
    net = fit_mlp_early_stopping(rows, [2, 8, 2], key="id", max_iter=30)
    assert max(passes) <= 30
    right = net.transform(rows).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert right > 0.9


def test_gradient_matches_differences_of_the_loss():
    rng = np.random.default_rng(3)
    layers, rows, labels = [4, 3, 3, 2], rng.normal(size=(9, 4)), rng.integers(0, 2, 9)
    flat = networks.first_weights(layers, 5).astype(float)

    def loss(weights):
        return -np.log(networks.outputs(rows, networks.layer_weights(weights, layers))[-1][np.arange(9), labels]).mean()

    steps = np.eye(len(flat)) * 1e-6
    wanted = [(loss(flat + s) - loss(flat - s)) / 2e-6 for s in steps]
    assert networks.gradient(rows, labels, flat, layers) == pytest.approx(np.array(wanted), abs=1e-7)
