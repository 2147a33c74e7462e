"""Scoring requests: parse, validate and score incoming request lines.

Each request names a target (``campaign``, ``survival`` or ``tract``) and
carries that model's inputs as one semicolon-separated line.  Jobs here
parse lines into typed fields, sort requests into accepted and rejected
with a reason, and score accepted ones in batch with the three saved
models.  The streaming scorer in ``tabfit.streaming`` applies the same
per-record logic as requests arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.operators.features import category_indices
from tabfit.operators.scoring import (
    TargetModel,
    model_vocabularies,
    validate_against,
    validate_requests,
    write_scored,
)
from tabfit.operators.sampling import concat
from tabfit.plans import campaign, survival, tracts
from tabfit.sources.records import REQUEST_FIELDS, TEXT, parse_request_lines
from tabfit.sources.tables import read_table
from tabfit.workspace import fresh_path, save_result

TABLE = "score_requests"
# Files taken per micro-batch, so a backlog never becomes one giant batch.
STREAM_FILES_PER_BATCH = 100
# Request ids that share a folder in the table of current answers.
REQUESTS_PER_RANGE = 1_000_000
CURRENT_SCHEMA = (
    "request_id long, received_at timestamp, target string, arrivals long, "
    "accepted boolean, reason string, prediction double, probability double"
)


def request_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per expected field of every request, with its trimmed text and
    its numeric value when the field is a valid number."""
    return parse_request_lines(read_table(spark, data_dir, TABLE))


def training_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values each text field takes among complete training rows (all
    complete contacts, all complete passengers): ``target``, ``field``, ``value``."""
    contacts = category_indices(campaign.campaign_complete_rows(spark, data_dir), campaign.SPEC.categorical)
    people = category_indices(survival.survival_complete_rows(spark, data_dir), survival.SPEC.categorical)
    of = lambda target, indices: indices.select(F.lit(target).alias("target"), F.col("feature").alias("field"), "value", "idx")
    return of("campaign", contacts).unionByName(of("survival", people))


def reject_bad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with ``accepted`` and the first reason it cannot be
    scored: too few fields, a bad number, or a category never seen in the
    complete training rows."""
    validated = validate_against(read_table(spark, data_dir, TABLE), training_values(spark, data_dir))
    return validated.select("request_id", "received_at", "target", "accepted", "reason")


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, TargetModel]:
    """The three saved models, keyed by request target."""
    return {
        "campaign": TargetModel(campaign.campaign_logistic_model(spark, data_dir), classifier=True),
        "survival": TargetModel(survival.survival_model(spark, data_dir), classifier=True),
        "tract": TargetModel(tracts.tract_model(spark, data_dir), classifier=False),
    }


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request against its target's saved model and score the
    accepted ones; scores and rejects are written as separate tables and
    returned together."""
    models = saved_models(spark, data_dir)
    requests = read_table(spark, data_dir, TABLE)
    validated = validate_requests(requests, model_vocabularies(models))
    scores_path = fresh_path(spark, "tables", "request_scores")
    rejects_path = fresh_path(spark, "tables", "request_rejects")
    write_scored(validated, models, scores_path, rejects_path)
    scores = spark.read.parquet(scores_path)
    rejects = spark.read.parquet(rejects_path)
    return scores.unionByName(rejects).select(
        "request_id", "received_at", "target", "accepted", "reason",
        F.col("prediction").cast("double"), F.col("probability").cast("double"),
    )


def score_requests_stream(spark: SparkSession, data_dir: str, stream_root: str | None = None) -> DataFrame:
    """Score the request table as a stream with the three saved models, until
    everything that has arrived is processed, and return what the stream
    wrote (scores and rejects).

    ``stream_root`` holds the stream's results and checkpoint; running again
    with the same root resumes from the checkpoint.  By default each call
    starts a fresh stream.
    """
    from tabfit.sources.tables import table_path
    from tabfit.streaming.requests import StreamPaths, read_scored, request_stream, start_scoring

    models = saved_models(spark, data_dir)
    paths = StreamPaths.under(stream_root or fresh_path(spark, "streams", "score_requests"))
    source = request_stream(spark, table_path(data_dir, TABLE), files_per_batch=STREAM_FILES_PER_BATCH)
    start_scoring(source, models, paths).awaitTermination()
    return read_scored(spark, paths)


def request_current_answers(spark: SparkSession, data_dir: str, stream_root: str | None = None) -> DataFrame:
    """One current answer per scoring request: that of its latest arrival.

    Requests are scored as a stream (see ``score_requests_stream``, also for
    ``stream_root``), which only ever adds answers.  ``arrivals`` counts a
    request's different arrival times; re-sent copies share one.
    """
    root = stream_root or fresh_path(spark, "streams", "score_requests")
    score_requests_stream(spark, data_dir, root)
    return update_current_answers(spark, root)


def update_current_answers(spark: SparkSession, stream_root: str, width: int = REQUESTS_PER_RANGE) -> DataFrame:
    """Bring the table of current answers up to date with a stream's new ones.

    Two tables are kept by ranges of ``width`` request ids: the answer of every
    arrival, and the current answer of every request.  Only ranges with new
    arrivals are read and written.  All arrivals of a range count, however
    late they come, so the result does not depend on the order or the batches
    in which requests arrive.
    """
    from tabfit.streaming.range_table import RangeTable
    from tabfit.streaming.requests import RESULT_SCHEMA, StreamPaths, last_batch, read_scored

    paths = StreamPaths.under(stream_root)
    arrivals = RangeTable(spark, f"{stream_root}/arrivals", RESULT_SCHEMA, "request_id", width)
    current = RangeTable(spark, f"{stream_root}/current", CURRENT_SCHEMA, "request_id", width)
    done, last = current.mark(), last_batch(spark, paths)
    if last > done:
        new = read_scored(spark, paths, after=done, upto=last)
        changed = save_result(spark, new.select(arrivals.range()).distinct(), "changed_ranges")
        arrivals.replace(changed, one_per_arrival(arrivals.rows(changed).unionByName(new)), last)
        current.replace(changed, current_answers(arrivals.rows(changed)), last)
    return current.rows()


def one_per_arrival(answers: DataFrame) -> DataFrame:
    """Answers without re-sent copies, which share ``request_id`` and ``received_at``."""
    fields = ["target", "accepted", "reason", "prediction", "probability"]
    arrivals = answers.groupBy("request_id", "received_at").agg(F.max(F.struct(*fields)).alias("answer"))
    return arrivals.select("request_id", "received_at", "answer.*")


def current_answers(arrivals: DataFrame) -> DataFrame:
    """The latest answer of each ``request_id``, and its number of arrivals (one row each)."""
    fields = ["target", "accepted", "reason", "prediction", "probability"]
    latest = arrivals.groupBy("request_id").agg(
        F.max(F.struct("received_at", *fields)).alias("last"), F.count("*").alias("arrivals")
    )
    return latest.select("request_id", "last.received_at", "last.target", "arrivals", *[f"last.{f}" for f in fields[1:]])


HOUR = 3_600_000_000


def request_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late scoring requests arrive and how many are retries, per target and
    hour (UTC) of arrival, to size the stream's trigger.

    Every row counts, copies included.  A retry is a row whose request also
    arrived earlier, under any target.  The median and the 95th percentile are
    delays that occur: the smallest that enough rows do not exceed.
    """
    requests = read_table(spark, data_dir, TABLE)
    arrived = F.unix_micros("received_at")
    rows = requests.groupBy(
        "request_id", "target", arrived.alias("arrived"), (arrived - F.unix_micros("sent_at")).alias("delay")
    ).agg(F.count("*").alias("n"))
    first = requests.groupBy(F.col("request_id").alias("of")).agg(F.min(arrived).alias("first"))
    hour = F.timestamp_micros(F.col("arrived") - F.pmod("arrived", F.lit(HOUR))).alias("hour")
    delays = rows.join(first, F.col("request_id") == F.col("of")).groupBy("target", hour, "delay").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("arrived") > F.col("first"), F.col("n")).otherwise(0)).alias("retries")
    )
    return delay_profile(save_result(spark, delays, "request_delays"))


def delay_profile(delays: DataFrame, step: int = 1_000_000) -> DataFrame:
    """Delays per target and hour from counts (``n``, ``retries``) of each delay in microseconds.

    Percentiles are found in two turns: first among delays rounded down to
    ``step``, then within the step that holds the percentile.  So no task
    ranks more different delays than a step has, or steps than there are.
    """
    group = ["target", "hour"]
    stepped = delays.withColumn("step", F.floor(F.col("delay") / step))
    in_order = Window.partitionBy(*group).orderBy("step")
    steps = stepped.groupBy(*group, "step").agg(F.sum("n").alias("n")).withColumns(
        {"upto": F.sum("n").over(in_order), "all": F.sum("n").over(Window.partitionBy(*group))}
    )
    reaches = lambda upto, percent: upto * 100 >= F.col("all") * percent
    steps = steps.withColumn("before", F.col("upto") - F.col("n"))
    turning = [reaches(F.col("upto"), p) & ~reaches(F.col("before"), p) for p in (50, 95)]
    steps = steps.where(turning[0] | turning[1]).select(*[F.col(c).alias(f"of_{c}") for c in (*group, "step")], "before", "all")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*group, "step")]
    within = Window.partitionBy(*group, "step").orderBy("delay")
    ranked = stepped.join(steps, same).withColumn("upto", F.col("before") + F.sum("n").over(within))
    reached = lambda percent: F.min(F.when(reaches(F.col("upto"), percent), F.col("delay"))) / 1e6
    percentiles = ranked.groupBy(*[F.col(c).alias(f"of_{c}") for c in group]).agg(
        reached(50).alias("median_delay_s"), reached(95).alias("p95_delay_s")
    )
    totals = delays.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        F.sum("retries").alias("retries"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum("n") / 1e6).alias("mean_delay_s"),
        (F.max("delay") / 1e6).alias("max_delay_s"),
    )
    return totals.join(percentiles, same[:2]).select(
        *group, "requests", "retries", "mean_delay_s", "median_delay_s", "p95_delay_s", "max_delay_s"
    )


def _feature_values(rows: DataFrame, target: str) -> DataFrame:
    """Training rows in long form: ``target, feature, text, number``."""
    values = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.col(name) if kind == TEXT else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if kind == TEXT else F.col(name)).cast("double").alias("number"),
        )
        for name, kind in REQUEST_FIELDS[target]
    ]
    return rows.select(F.lit(target).alias("target"), F.inline(F.array(*values)))


def request_training_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far scoring requests differ from each model's training data, per feature.

    ``shift`` is the difference of a numeric feature's means in training
    standard deviations.  ``distance`` is the total variation distance between
    a text feature's value shares: 0 for equal shares, 1 for no value in
    common.  Requests that would be rejected count for the fields they have.
    """
    training = concat(
        _feature_values(campaign.campaign_complete_rows(spark, data_dir), "campaign"),
        _feature_values(survival.survival_complete_rows(spark, data_dir), "survival"),
        _feature_values(tracts.tract_complete_rows(spark, data_dir), "tract"),
    ).withColumn("asked", F.lit(False))
    asked = parse_request_lines(read_table(spark, data_dir, TABLE))
    asked = asked.select("target", F.col("field").alias("feature"), "text", "number", F.lit(True).alias("asked"))
    values = training.unionByName(asked)
    kinds = [(t, name, kind == TEXT) for t, fields in REQUEST_FIELDS.items() for name, kind in fields]
    features = F.broadcast(spark.createDataFrame(kinds, "target string, feature string, is_text boolean"))
    feature = ["target", "feature"]
    side = lambda value, is_asked: F.when(F.col("asked") == is_asked, F.col(value))
    numbers = values.join(features.where("not is_text"), feature).groupBy(feature).agg(
        F.count(side("number", False)).alias("train_rows"),
        F.count(side("number", True)).alias("request_rows"),
        F.avg(side("number", False)).alias("train_mean"),
        F.avg(side("number", True)).alias("request_mean"),
        F.stddev_samp(side("number", False)).alias("spread"),
    )
    shift = F.when(F.col("spread") > 0, (F.col("request_mean") - F.col("train_mean")) / F.col("spread"))
    numbers = numbers.select(*feature, "train_rows", "request_rows", "train_mean", "request_mean", shift.alias("shift"))
    texts = values.join(features.where("is_text"), feature).where("text is not null").groupBy(*feature, "text").agg(
        F.count(side("text", False)).alias("trained"), F.count(side("text", True)).alias("requested")
    )
    totals = texts.groupBy(feature).agg(F.sum("trained").alias("train_rows"), F.sum("requested").alias("request_rows"))
    # One row per text feature.
    apart = F.abs(F.try_divide("trained", "train_rows") - F.try_divide("requested", "request_rows"))
    texts = texts.join(F.broadcast(totals), feature).groupBy(*feature, "train_rows", "request_rows")
    texts = texts.agg(F.least(F.sum(apart) / 2, F.lit(1.0)).alias("distance"))
    found = numbers.unionByName(texts, allowMissingColumns=True)
    return features.drop("is_text").join(found, feature, "left").fillna(0, ["train_rows", "request_rows"])


# SQL stating the expected result (DuckDB, tables as views): delays per target and hour of arrival.
REQUEST_LATENCY_SQL = """
WITH x AS (
  SELECT target, date_trunc('hour', received_at) AS hour,
         epoch_us(received_at) - epoch_us(sent_at) AS delay,
         received_at > min(received_at) OVER (PARTITION BY request_id) AS retry
  FROM score_requests
)
SELECT target, hour, count(*) AS requests, count(*) FILTER (WHERE retry) AS retries,
       sum(delay) / count(*) / 1e6 AS mean_delay_s, quantile_disc(delay, 0.5) / 1e6 AS median_delay_s,
       quantile_disc(delay, 0.95) / 1e6 AS p95_delay_s, max(delay) / 1e6 AS max_delay_s
FROM x GROUP BY target, hour
"""


def _field_rows_sql() -> str:
    rows = [
        f"('{t}', {i + 1}, '{name}', '{kind}')"
        for t, fields in REQUEST_FIELDS.items()
        for i, (name, kind) in enumerate(fields)
    ]
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS f(target, position, field, kind)"


_TRIMMED = r"regexp_replace(r.parts[f.position], '^\s+|\s+$', '', 'g')"
_VALID_NUMBER = r"""(f.kind = 'int' AND regexp_matches(x.text, '^[+-]?[0-9]+$'))
        OR (f.kind = 'double'
            AND regexp_matches(x.text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))"""

# SQL stating the expected result (DuckDB, tables as views): every request's fields by position.
PARSED_REQUEST_FIELDS_SQL = f"""
WITH fields AS ({_field_rows_sql()}),
req AS (SELECT request_id, received_at, target, string_split(line, ';') AS parts FROM score_requests),
x AS (
  SELECT r.request_id, r.received_at, r.target, f.position, f.field, f.kind,
         CASE WHEN len(r.parts) >= f.position THEN {_TRIMMED} END AS text
  FROM req r JOIN fields f ON r.target = f.target
)
SELECT request_id, received_at, target, CAST(position AS INTEGER) AS position, field, text,
       CASE WHEN {_VALID_NUMBER.replace('f.kind', 'kind').replace('x.text', 'text')}
            THEN CAST(text AS DOUBLE) END AS number
FROM x
"""

# SQL stating the expected result (DuckDB, tables as views): accepted or rejected, with the first
# reason, against categories seen among complete contacts and passengers.
REQUEST_REJECTIONS_SQL = f"""
WITH fields AS ({_field_rows_sql()}),
contacts AS (
  SELECT * FROM campaign_contacts
  WHERE y IS NOT NULL AND job IS NOT NULL AND marital IS NOT NULL AND education IS NOT NULL
    AND contact IS NOT NULL AND month IS NOT NULL AND poutcome IS NOT NULL AND age IS NOT NULL
    AND in_default IS NOT NULL AND balance IS NOT NULL AND NOT isnan(balance) AND housing IS NOT NULL
    AND loan IS NOT NULL AND day IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL
    AND pdays IS NOT NULL AND previous IS NOT NULL
),
people AS (
  SELECT * FROM passengers
  WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND NOT isnan(age) AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL
    AND NOT isnan(fare) AND embarked IS NOT NULL
),
seen AS (
  SELECT DISTINCT 'campaign' AS target, 'job' AS field, job AS value FROM contacts
  UNION SELECT DISTINCT 'campaign', 'marital', marital FROM contacts
  UNION SELECT DISTINCT 'campaign', 'education', education FROM contacts
  UNION SELECT DISTINCT 'campaign', 'contact', contact FROM contacts
  UNION SELECT DISTINCT 'campaign', 'month', month FROM contacts
  UNION SELECT DISTINCT 'campaign', 'poutcome', poutcome FROM contacts
  UNION SELECT DISTINCT 'survival', 'sex', sex FROM people
  UNION SELECT DISTINCT 'survival', 'embarked', embarked FROM people
),
req AS (
  SELECT row_number() OVER () AS rid, request_id, received_at, target,
         string_split(line, ';') AS parts
  FROM score_requests
),
width AS (SELECT target, max(position) AS m FROM fields GROUP BY target),
x AS (
  SELECT r.rid, r.target, f.field, f.kind,
         CASE WHEN len(r.parts) >= f.position THEN {_TRIMMED} END AS text
  FROM req r JOIN fields f ON r.target = f.target
),
checks AS (
  SELECT x.rid,
         bool_or(f.kind IN ('int', 'double') AND NOT coalesce({_VALID_NUMBER}, false)) AS bad_number,
         bool_or(f.kind = 'text' AND s.value IS NULL) AS unseen
  FROM x JOIN fields f ON x.target = f.target AND x.field = f.field
  LEFT JOIN seen s ON s.target = x.target AND s.field = x.field AND s.value = x.text
  GROUP BY x.rid
)
SELECT r.request_id, r.received_at, r.target,
       reason IS NULL AS accepted, reason
FROM (
  SELECT r.*,
         CASE WHEN w.m IS NULL THEN 'unknown_target'
              WHEN len(r.parts) < w.m THEN 'too_few_fields'
              WHEN c.bad_number THEN 'bad_number'
              WHEN c.unseen THEN 'unseen_category' END AS reason
  FROM req r LEFT JOIN width w ON r.target = w.target LEFT JOIN checks c ON r.rid = c.rid
) r
"""
