"""Inputs and saved models on storage reached by URI, and errors that must surface."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabfit.functions import is_integer_text
from tabfit.operators.models import stored_model
from tabfit.plans import requests
from tabfit.sources.csv import write_csv
from tabfit.streaming.requests import NOTE_SCHEMA, RESULT_SCHEMA, StreamPaths, read_scored, request_stream


def test_request_stream_reads_a_single_file_by_uri(spark, small_dir, tmp_path):
    stream = request_stream(spark, f"file://{small_dir}/score_requests.parquet")
    out = str(tmp_path / "out")
    query = stream.writeStream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(out)
    query.awaitTermination()
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_dir}/score_requests.parquet").count()


def test_damaged_scores_are_an_error(spark, tmp_path):
    paths = StreamPaths.under(str(tmp_path))
    assert read_scored(spark, paths).count() == 0
    spark.createDataFrame([(0, 0, "first")], NOTE_SCHEMA).write.parquet(f"{paths.finished}/small/0")
    spark.createDataFrame([], RESULT_SCHEMA).write.parquet(f"{paths.rejects}/small/part=0/batch=0/attempt=first")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_scored(spark, paths).collect()
    folder = pathlib.Path(paths.scores) / "small/part=0/batch=0/attempt=first"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="part-0"):
        read_scored(spark, paths).collect()


def test_damaged_model_is_an_error_and_an_unfinished_one_is_skipped(spark, tmp_path):
    base = tmp_path / "with a space"
    rows = spark.createDataFrame([(1.0,)], "x double")
    fit = lambda: Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="v")]).fit(rows)
    stored_model(spark, str(base), fit)
    (base / "9" / "model").mkdir(parents=True)
    assert stored_model(spark, str(base), None).stages
    [metadata] = [p for p in base.glob("*/model/metadata") if p.exists()]
    for part in [*metadata.glob("part-*"), *metadata.glob(".part-*")]:
        part.write_text("damaged")
    with pytest.raises(Exception):
        stored_model(spark, str(base), fit)


def test_line_break_is_no_part_of_an_integer(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "x string")
    assert [r[0] for r in rows.select(is_integer_text(F.col("x"))).collect()] == [True, False]


def test_csv_files_have_bounded_length(spark, tmp_path):
    write_csv(spark.range(10).coalesce(1), str(tmp_path / "out"), records_per_file=4)
    assert len(list((tmp_path / "out").glob("part-*"))) == 3


def test_request_latency_matches_pandas(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/score_requests.parquet").toPandas()
    rows["hour"] = rows["received_at"].dt.floor("h")
    rows["delay"] = (rows["received_at"] - rows["sent_at"]).dt.total_seconds()
    rows["retry"] = rows["received_at"] > rows.groupby("request_id")["received_at"].transform("min")
    groups = rows.groupby(["target", "hour"])
    expected = {k: (len(g), g["retry"].sum(), round(g["delay"].mean(), 4), round(g["delay"].max(), 4)) for k, g in groups}
    got = requests.request_latency_profile(spark, small_dir).toPandas().dropna(subset=["target", "hour"])
    assert {(r.target, r.hour): (r.requests, r.retries, round(r.mean_delay_s, 4), round(r.max_delay_s, 4)) for r in got.itertuples()} == expected
