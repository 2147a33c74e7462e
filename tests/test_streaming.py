"""The streaming scorer: equal to batch, and a restart neither loses nor repeats rows."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tabfit.plans import requests
from tabfit.sources.tables import read_table
from tabfit.streaming import requests as streaming
from tabfit.streaming.requests import StreamPaths, read_scored, request_stream, start_scoring


def _bag(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_stream_equals_batch(spark, small_dir):
    batch = requests.score_requests_batch(spark, small_dir)
    stream = requests.score_requests_stream(spark, small_dir)
    assert stream.columns == batch.columns
    assert _bag(stream) == _bag(batch)
    assert stream.count() == read_table(spark, small_dir, "score_requests").count()


def test_restart_resumes_without_loss_or_repeats(spark, small_dir, tmp_path):
    source = read_table(spark, small_dir, "score_requests")
    incoming = tmp_path / "incoming"
    parts = source.randomSplit([1.0, 1.0, 1.0], seed=3)
    models = requests.saved_models(spark, small_dir)
    paths = StreamPaths.under(str(tmp_path / "stream"))

    parts[0].write.parquet(str(incoming / "a"))
    first = start_scoring(request_stream(spark, str(incoming / "*")), models, paths)
    first.awaitTermination()
    after_first = read_scored(spark, paths).count()
    assert after_first == parts[0].count()

    parts[1].write.parquet(str(incoming / "b"))
    parts[2].write.parquet(str(incoming / "c"))
    second = start_scoring(request_stream(spark, str(incoming / "*")), models, paths)
    second.awaitTermination()

    out = read_scored(spark, paths)
    assert out.count() == source.count()
    scored_ids = Counter(r.request_id for r in out.select("request_id").collect())
    assert scored_ids == Counter(r.request_id for r in source.select("request_id").collect())


def test_bounded_batches_cover_every_file(spark, small_dir, tmp_path):
    source = read_table(spark, small_dir, "score_requests")
    incoming = tmp_path / "incoming"
    for i, part in enumerate(source.randomSplit([1.0, 1.0, 1.0], seed=5)):
        part.coalesce(1).write.parquet(str(incoming / f"p{i}"))
    paths = StreamPaths.under(str(tmp_path / "stream"))
    query = start_scoring(
        request_stream(spark, str(incoming / "*"), files_per_batch=1), requests.saved_models(spark, small_dir), paths
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert read_scored(spark, paths).count() == source.count()


@pytest.mark.parametrize("broken", ["scores", "rejects", "finished"])
def test_stop_within_a_batch_neither_loses_nor_repeats_rows(spark, small_dir, tmp_path, broken):
    """The stream stops before or after one of a batch's writes, and is started again."""
    batch = requests.score_requests_batch(spark, small_dir)
    models = requests.saved_models(spark, small_dir)
    paths = StreamPaths.under((tmp_path / "stream").as_uri())
    start = lambda: start_scoring(request_stream(spark, f"file://{small_dir}/score_requests.parquet"), models, paths)
    blocked = tmp_path / "stream" / broken
    blocked.parent.mkdir()
    blocked.write_text("a file where the folder belongs")
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    blocked.rename(tmp_path / "moved")
    assert read_scored(spark, paths).count() == 0
    start().awaitTermination()
    assert _bag(read_scored(spark, paths)) == _bag(batch)


def test_repeated_attempt_counts_once(spark, small_dir, tmp_path):
    """A batch may be finished twice when the stream stops before its checkpoint notes it."""
    models, source = requests.saved_models(spark, small_dir), f"{small_dir}/score_requests.parquet"
    paths = StreamPaths.under(str(tmp_path / "stream"))
    for checkpoint in ("one", "two"):
        again = StreamPaths(paths.scores, paths.rejects, paths.finished, str(tmp_path / checkpoint))
        start_scoring(request_stream(spark, source), models, again).awaitTermination()
    assert read_scored(spark, paths).count() == read_table(spark, small_dir, "score_requests").count()


def test_small_files_are_merged_and_late_arrivals_rewrite_their_range_only(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming, "PART", 3)
    source = read_table(spark, small_dir, "score_requests").orderBy("received_at").toPandas()
    models, root = requests.saved_models(spark, small_dir), str(tmp_path / "stream")
    paths, width = StreamPaths.under(root), 40
    old = source["request_id"] // width == source["request_id"].min() // width
    late = source[old].head(2).assign(received_at=lambda rows: rows["received_at"] + pd.Timedelta("1s"))
    pieces = [source[i::7] for i in range(7)] + [late]

    def arrive(some):
        for i in some:
            table = spark.createDataFrame(pieces[i], schema=read_table(spark, small_dir, "score_requests").schema)
            table.coalesce(1).write.parquet(str(tmp_path / "incoming" / f"p{i}"))
            start_scoring(request_stream(spark, str(tmp_path / "incoming" / "*")), models, paths).awaitTermination()
        return requests.update_current_answers(spark, root, width)

    def plain(rows):
        rows = rows.drop_duplicates(["request_id", "received_at"]).sort_values("received_at").groupby("request_id")
        return {k: (v["received_at"].iloc[-1], len(v)) for k, v in rows}

    found = lambda table: {r["request_id"]: (pd.Timestamp(r["received_at"]), r["arrivals"]) for r in table.collect()}
    assert found(arrive(range(3))) == plain(pd.concat(pieces[:3]))
    assert found(arrive(range(3, 7))) == plain(pd.concat(pieces[:7]))
    assert sorted(p.name for p in (tmp_path / "stream/scores/merged").glob("part=*")) == ["part=0", "part=1"]
    # Merged parts can be read without their small files.
    (tmp_path / "stream/scores/small/part=0").rename(tmp_path / "elsewhere")
    assert read_scored(spark, paths).count() == len(source)

    assert found(arrive([7])) == plain(pd.concat(pieces))
    versions = sorted((tmp_path / "stream/current/rows").glob("version=*"))
    assert [len(list(v.glob("range=*"))) for v in versions][-1] == 1 < len(list(versions[0].glob("range=*")))
    again = requests.update_current_answers(spark, root, width)
    assert found(again) == plain(pd.concat(pieces)) and len(list((tmp_path / "stream/current/rows").glob("version=*"))) == 3
