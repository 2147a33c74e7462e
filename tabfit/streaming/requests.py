"""Score request lines continuously as they arrive.

A file stream reads new request files as they land.  Every record is
validated and scored exactly as the batch job does it, with models loaded
once when the stream starts.  No state is kept between records: late or
repeated requests are scored again, never merged or dropped, and no
watermark is set, so nothing is ever too late.

Each micro-batch is read once and written to two new folders, one for scores
and one for rejects.  A note that names them is written last.  A batch that
was interrupted is repeated after a restart, into folders of its own, and
readers take one finished attempt of each batch.  So no output row is lost or
repeated, and nothing is overwritten.

``PART`` batches make a part.  Before the first batch of the next part is
written, the part's many small files are merged into few large ones, with a
note of their own.  So readers meet the small files of one part only, however
long the stream has run, and the small files of merged parts may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabfit.operators.scoring import TargetModel, model_vocabularies, validate_requests, write_scored
from tabfit.sources.tables import SCHEMAS
from tabfit.workspace import path_exists

RESULT_SCHEMA = (
    "request_id long, received_at timestamp, target string, accepted boolean, "
    "reason string, prediction double, probability double"
)
STORED_SCHEMA = f"{RESULT_SCHEMA}, batch long, part long, attempt string"
STORED = [column.split()[0] for column in STORED_SCHEMA.split(", ")]
NOTE_SCHEMA = "part long, batch long, attempt string"
PART = 1000  # batches; a stream keeps its number for life


@dataclass(frozen=True)
class StreamPaths:
    """Where a request stream writes: scores, rejects, notes of what is finished, and its checkpoint."""

    scores: str
    rejects: str
    finished: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        root = root.rstrip("/")
        return cls(f"{root}/scores", f"{root}/rejects", f"{root}/finished", f"{root}/checkpoint")


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of request rows from the Parquet files at ``path``.

    ``path`` is one file, a folder that receives request files, or a glob, on
    any file system that the session can read.
    """
    reader = spark.readStream.schema(SCHEMAS["score_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    # A file stream takes a single file only through a glob, here of one name.
    return reader.parquet(path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]")


def start_scoring(
    stream: DataFrame,
    models: Mapping[str, TargetModel],
    paths: StreamPaths,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring ``stream`` with fixed ``models`` into ``paths``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on the default trigger.
    """
    vocabularies = model_vocabularies(models)

    def write(batch: DataFrame, number: int) -> None:
        part, attempt = number // PART, f"b{number:012d}-{uuid.uuid4().hex}"
        if number % PART == 0 and part:
            merge_part(batch.sparkSession, paths, part - 1)
        validated = validate_requests(batch, vocabularies)
        folder = f"part={part}/batch={number}/attempt={attempt}"
        write_scored(validated, models, f"{paths.scores}/small/{folder}", f"{paths.rejects}/small/{folder}")
        _note(batch.sparkSession, f"{paths.finished}/small/{part}", part, number, attempt)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _note(spark: SparkSession, path: str, part: int, batch: int | None, attempt: str) -> None:
    note = spark.createDataFrame([(part, batch, attempt)], NOTE_SCHEMA)
    note.coalesce(1).write.mode("append").parquet(path)


def _finished(spark: SparkSession, base: str, folder: str, notes: str, by: str) -> DataFrame:
    """Rows under ``base``/``folder`` that belong to a noted attempt, one for each value of ``by``."""
    if not path_exists(spark, notes):
        return spark.createDataFrame([], STORED_SCHEMA)
    attempts = spark.read.schema(NOTE_SCHEMA).parquet(notes).where("part >= 0").groupBy(by).agg(F.min("attempt").alias("attempt"))
    # The attempt is a folder name, so other attempts are not read.
    rows = spark.read.schema(STORED_SCHEMA).option("basePath", base).parquet(f"{base}/{folder}")
    return rows.join(attempts.select("attempt"), "attempt", "left_semi").select(*STORED)


def _small(spark: SparkSession, paths: StreamPaths, root: str, part: int) -> DataFrame:
    """A part's finished rows from the files of its batches."""
    return _finished(spark, f"{root}/small", f"part={part}", f"{paths.finished}/small/{part}", "batch")


def _open_part(spark: SparkSession, paths: StreamPaths) -> int:
    """The part that has not been merged yet."""
    merged = f"{paths.finished}/merged"
    if not path_exists(spark, merged):
        return 0
    return spark.read.schema(NOTE_SCHEMA).parquet(merged).agg(F.max("part")).first()[0] + 1


def merge_part(spark: SparkSession, paths: StreamPaths, part: int) -> None:
    """Write a part's finished rows to files of full size."""
    attempt = f"m{part:012d}-{uuid.uuid4().hex}"
    for root in (paths.scores, paths.rejects):
        rows = _small(spark, paths, root, part).drop("part", "attempt").hint("rebalance")
        rows.write.parquet(f"{root}/merged/part={part}/attempt={attempt}")
    _note(spark, f"{paths.finished}/merged", part, None, attempt)


def last_batch(spark: SparkSession, paths: StreamPaths) -> int:
    """Number of the newest finished batch, -1 if there is none."""
    part = _open_part(spark, paths)
    notes = f"{paths.finished}/small/{part}"
    if not path_exists(spark, notes):
        return part * PART - 1
    return spark.read.schema(NOTE_SCHEMA).parquet(notes).agg(F.max("batch")).first()[0]


def read_scored(spark: SparkSession, paths: StreamPaths, after: int = -1, upto: int | None = None) -> DataFrame:
    """What the stream has finished so far, scores and rejects together.

    ``after`` and ``upto`` choose the batches with higher numbers than the
    first and none above the second.  A stream that has not finished a batch
    counts as empty; files that cannot be read are an error.
    """
    part, found = _open_part(spark, paths), None
    for root in (paths.scores, paths.rejects):
        merged = _finished(spark, f"{root}/merged", "", f"{paths.finished}/merged", "part")
        rows = merged.where(F.col("part") >= max(after, 0) // PART).unionByName(_small(spark, paths, root, part))
        found = rows if found is None else found.unionByName(rows)
    if upto is not None:
        found = found.where(F.col("batch") <= upto)
    return found.where(F.col("batch") > after).drop("batch", "part", "attempt")
