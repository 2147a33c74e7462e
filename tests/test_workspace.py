"""The shared work folder and the versioned model store."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from tabfit.operators.models import linear, saved_versions, stored_model
from tabfit.workspace import fingerprint, fresh_path, work_root


def test_work_root_is_the_checkpoint_setting(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_path(spark, "tables", "x"), fresh_path(spark, "tables", "x")
    assert a != b and a.startswith(work_root(spark))
    assert fingerprint("m", 1, (0.7, 0.3)) == fingerprint("m", 1, (0.7, 0.3))
    assert fingerprint("m", 1) != fingerprint("m", 2)


def test_model_versions_are_kept_and_the_newest_is_loaded(spark, tmp_path):
    # Made-up rows: y = 3x.
    df = spark.createDataFrame([(float(x), 3.0 * x) for x in range(10)], "x double, label double")
    fits = []

    def fit():
        stages = [VectorAssembler(inputCols=["x"], outputCol="features"), linear()]
        model = Pipeline(stages=stages).fit(df)
        fits.append(model)
        return model

    base = str(tmp_path / "models" / "line")
    first = stored_model(spark, base, fit)
    again = stored_model(spark, base, fit)
    assert len(fits) == 1
    assert again.stages[-1].coefficients[0] == first.stages[-1].coefficients[0]
    stored_model(spark, base, fit, refit=True)
    versions = saved_versions(spark, base)
    assert len(fits) == 2 and len(versions) == 2
    assert all(os.path.isdir(v.removeprefix("file:")) for v in versions)


def test_local_session_without_setting_gets_one_stable_folder(tmp_path):
    import subprocess
    import sys
    import textwrap

    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    script = textwrap.dedent(
        """
        import sys
        sys.path.insert(0, %r)
        from pyspark.sql import SparkSession
        from tabfit.workspace import work_root
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        first, second = work_root(spark), work_root(spark)
        assert first == second, (first, second)
        assert spark.sparkContext.getCheckpointDir() is not None
        spark.range(3).checkpoint(eager=True)
        print("STABLE", first)
        """
    ) % os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=str(empty_conf))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert "STABLE" in out.stdout, out.stderr[-2000:]
