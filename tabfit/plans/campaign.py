"""Deposit campaign: will a contacted client subscribe?

The contacts table is the largest input.  Jobs here clean it (complete rows,
one class), profile it, learn category indices and feature vectors, split,
sample and shuffle it, fit logistic and neural classifiers on a seeded 70/30
split, compare them, report coefficients, and score every contact with the
saved logistic model.

Repeated rows (re-sent batches) are kept everywhere: they are copies of one
record, share a ``contact_id``, and therefore always land in the same part of
a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions import complete_condition, uniform_hash
from tabfit.operators.features import (
    CATEGORY,
    NUMERIC,
    FeatureSpec,
    category_indices,
    fit_encoder,
    vector_column_to_array,
)
from tabfit.operators.metrics import binary_counts, confusion_table
from tabfit.operators.models import (
    classifier_pipeline,
    coefficient_rows,
    coefficient_table,
    exact_logistic_fit,
    fit_persisted,
    logistic,
    mlp_pipeline_fit,
    stored_model,
)
from tabfit.operators.prepare import join_small, with_label
from tabfit.operators.profile import column_profile
from tabfit.operators.sampling import capped_sample, concat, number_rows, shuffle
from tabfit.operators.scoring import feature_contributions
from tabfit.plans._common import (
    SPLIT_SEED,
    complete_table,
    holdout_model_path,
    probability_of_one,
    with_part,
)
from tabfit.sources.tables import read_table
from tabfit.workspace import save_result, work_root

TABLE = "campaign_contacts"
# Categorical inputs, in vector order.
CATEGORICAL = ("job", "marital", "education", "contact", "month", "poutcome")
# Numeric inputs, in vector order after the one-hot blocks.
NUMERICAL = (
    "age", "in_default", "balance", "housing", "loan",
    "day", "duration", "campaign", "pdays", "previous",
)
SPEC = FeatureSpec(
    label="y",
    inputs=tuple((c, CATEGORY) for c in CATEGORICAL) + tuple((c, NUMERIC) for c in NUMERICAL),
    key="contact_id",
)
MLP_SEED = 1234
MLP_BLOCK = 128
MLP_MAX_ITER = 1000
# The deep layout: nineteen layers of 15 units after the input, the last one
# being the softmax output.
DEEP_LAYERS = (15,) * 19


def campaign_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``contact_id, label, <16 features>`` for contacts whose label and sixteen
    features are non-null and not NaN; repeated rows are kept."""
    return complete_table(spark, data_dir, TABLE, SPEC)


def campaign_positive_contacts(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """The complete contacts of one class (subscribers by default)."""
    return with_label(campaign_complete_rows(spark, data_dir), label)


def campaign_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every raw column before cleaning (one row per column)."""
    return column_profile(read_table(spark, data_dir, TABLE))


def campaign_category_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every value of the six categorical features over complete rows."""
    return category_indices(campaign_complete_rows(spark, data_dir), CATEGORICAL)


def campaign_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete contact's model input: six one-hot blocks (k - 1 slots,
    most frequent value first), then the ten numeric features."""
    # Fitting the indexer is a single pass, so the rows are read twice rather
    # than cached: caching the whole table would cost more than a second scan.
    rows = campaign_complete_rows(spark, data_dir)
    encoder = fit_encoder(rows, SPEC)
    return encoder.transform(rows).select(
        "contact_id", "label", vector_column_to_array("features").alias("features")
    )


def campaign_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``contact_id, label, part``: the seeded 70/30 hash split of complete rows."""
    return with_part(campaign_complete_rows(spark, data_dir), "contact_id").select(
        "contact_id", "label", "part"
    )


def campaign_balanced_sample(
    spark: SparkSession,
    data_dir: str,
    train_cap: int = 1000,
    test_cap: int = 2000,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Class-balanced training and test samples, each in seeded random order.

    Within each part and class, ``min(cap, rows available)`` rows are picked
    at random; the classes are concatenated (repeats kept) and each part is
    numbered 1..m in shuffled order.
    """
    parts = with_part(campaign_complete_rows(spark, data_dir), "contact_id")
    cap = F.when(F.col("part") == "train", train_cap).otherwise(test_cap)
    picked = capped_sample(parts, ["part", "label"], "contact_id", cap, seed)
    # Each part holds at most (classes x cap) rows, so numbering per part is bounded.
    order = uniform_hash(F.concat_ws("#", F.col("contact_id"), F.col("copy_no")), seed, "shuffle:")
    w = Window.partitionBy("part").orderBy(order, F.col("contact_id"), F.col("copy_no"))
    return picked.select(
        "contact_id", "label", "part", F.row_number().over(w).cast("long").alias("position")
    )


def campaign_shuffled_rows(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """All complete contacts in a seeded random order, numbered 1..n."""
    rows = campaign_complete_rows(spark, data_dir).select("contact_id", "label")
    return shuffle(rows, "contact_id", seed).select("contact_id", "label", "position")


def campaign_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and one coefficient per encoded feature of the unpenalised
    logistic model fitted on all complete contacts."""
    rows = campaign_complete_rows(spark, data_dir)
    model = exact_logistic_fit(SPEC, rows)
    return coefficient_table(spark, coefficient_rows(SPEC, model))


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = with_part(campaign_complete_rows(spark, data_dir), "contact_id")
    return parts.where(F.col("part") == "train")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = with_part(campaign_complete_rows(spark, data_dir), "contact_id")
    return parts.where(F.col("part") == "test")


def campaign_logistic_model(spark: SparkSession, data_dir: str, refit: bool = False) -> PipelineModel:
    """The saved logistic response model (encoders and model fitted on the
    training part), fitting it first when it is not stored yet."""
    path = holdout_model_path(spark, data_dir, TABLE, "campaign_logistic")
    def fit():
        estimator = logistic()
        return fit_persisted(classifier_pipeline(SPEC, estimator), _training_rows(spark, data_dir))

    return stored_model(spark, path, fit, refit)


def campaign_mlp_model(
    spark: SparkSession,
    data_dir: str,
    hidden: Sequence[int] = (15,),
    layers: Sequence[int] | None = None,
    refit: bool = False,
) -> PipelineModel:
    """The saved neural response model; ``layers`` (after the input width)
    overrides the default of one hidden layer and two outputs."""
    name = "campaign_mlp" if layers is None else "campaign_mlp_" + "-".join(map(str, layers))
    path = holdout_model_path(spark, data_dir, TABLE, name + "_" + "-".join(map(str, hidden)))

    def fit():
        return mlp_pipeline_fit(
            _training_rows(spark, data_dir), SPEC, hidden, None, 2,
            MLP_SEED, MLP_BLOCK, MLP_MAX_ITER, tail_layers=layers,
        )

    return stored_model(spark, path, fit, refit)


def _scored_test(model: PipelineModel, test: DataFrame, threshold_rule: bool) -> DataFrame:
    """Transform held-out rows (rows with unseen categories are skipped by the
    model's indexer) and attach an integer prediction."""
    scored = model.transform(test)
    if threshold_rule:
        return scored.withColumn("prediction", (probability_of_one() > 0.5).cast("int"))
    return scored.withColumn("prediction", F.col("prediction").cast("int"))


def campaign_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit encoders and the logistic model on 70% of complete contacts, save
    the model, and report the held-out confusion cells and accuracy."""
    model = campaign_logistic_model(spark, data_dir, refit=True)
    scored = _scored_test(model, _test_rows(spark, data_dir), True)
    return save_result(spark, confusion_table(scored), "campaign_logistic_holdout")


def campaign_mlp_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same split with a feed-forward network (one hidden layer of 15)."""
    model = campaign_mlp_model(spark, data_dir, refit=True)
    scored = _scored_test(model, _test_rows(spark, data_dir), False)
    return save_result(spark, confusion_table(scored), "campaign_mlp_holdout")


def campaign_deep_mlp_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network with the explicit deep layout (nineteen layers of 15)."""
    model = campaign_mlp_model(spark, data_dir, layers=DEEP_LAYERS, refit=True)
    scored = _scored_test(model, _test_rows(spark, data_dir), False)
    return save_result(spark, confusion_table(scored), "campaign_deep_mlp_holdout")


def campaign_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic and neural models on one shared split, side by side:
    ``model, test_rows, tp, fp, tn, fn, accuracy``."""
    test = _test_rows(spark, data_dir)
    return concat(
        *[
            binary_counts(_scored_test(model, test, rule)).select(F.lit(name).alias("model"), "*")
            for name, model, rule in (
                ("logistic", campaign_logistic_model(spark, data_dir, refit=True), True),
                ("mlp", campaign_mlp_model(spark, data_dir, refit=True), False),
            )
        ]
    )


def campaign_score_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription probability and predicted class of every contact whose
    sixteen features are present and whose categories the saved model knows;
    written as a table."""
    model = campaign_logistic_model(spark, data_dir)
    raw = read_table(spark, data_dir, TABLE)
    rows = raw.where(complete_condition(raw, SPEC.features)).select("contact_id", *SPEC.features)
    p = probability_of_one()
    scored = model.transform(rows).select(
        "contact_id", p.alias("probability"), (p > 0.5).cast("int").alias("prediction")
    )
    return save_result(spark, scored, "campaign_score_contacts")


def campaign_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients who have not subscribed, likeliest subscriber first; written as a table.

    ``position, client_id, contacts, probability``: a client counts as
    subscribed once any of their rows says so.  ``contacts`` counts different
    contacts, ``probability`` is the highest among the client's scored rows
    (clients without one are left out), and ties go to the smaller client_id.
    """
    model = campaign_logistic_model(spark, data_dir)
    raw = read_table(spark, data_dir, TABLE)
    clients = raw.groupBy("client_id").agg(
        F.count_distinct("contact_id").alias("contacts"),
        F.max(F.coalesce(F.col("y") == 1, F.lit(False))).alias("subscribed"),
    )
    rows = raw.where(complete_condition(raw, SPEC.features)).select("client_id", *SPEC.features)
    chances = model.transform(rows).groupBy("client_id").agg(F.max(probability_of_one()).alias("probability"))
    open_clients = clients.where("not subscribed").join(chances, "client_id")
    listed = number_rows(
        open_clients.select("client_id", "contacts", "probability"), [F.desc("probability"), F.asc("client_id")]
    )
    return save_result(spark, listed.select("position", "client_id", "contacts", "probability"), "campaign_call_list")


def campaign_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered a contact's predicted chance to subscribe.

    ``contact_id, probability, base, contributions, top_feature`` for the rows
    of ``campaign_score_contacts``.  ``base`` is the mean log-odds of all scored
    rows, and a contribution is what the feature adds to the row's log-odds
    beyond its mean, so both together give the row's log-odds.
    ``top_feature`` adds most, the first by name of equal ones.
    """
    model = campaign_logistic_model(spark, data_dir)
    raw = read_table(spark, data_dir, TABLE)
    rows = raw.where(complete_condition(raw, SPEC.features)).select("contact_id", *SPEC.features)
    added = feature_contributions(SPEC, model)
    scored = model.transform(rows).select(
        "contact_id", probability_of_one().alias("probability"), F.struct(*[c.alias(f) for f, c in added.items()]).alias("added")
    )
    means = scored.agg(*[F.coalesce(F.avg(f"added.{f}"), F.lit(0.0)).alias(f) for f in added]).first().asDict()
    beyond = {f: F.col(f"added.{f}") - means[f] for f in added}
    top = F.array_min(F.array(*[F.struct((-c).alias("less"), F.lit(f).alias("feature")) for f, c in beyond.items()]))
    reasons = scored.select(
        "contact_id",
        "probability",
        F.lit(float(model.stages[-1].intercept) + sum(means.values())).alias("base"),
        F.create_map(*[part for f, c in beyond.items() for part in (F.lit(f), c)]).alias("contributions"),
        top["feature"].alias("top_feature"),
    )
    return save_result(spark, reasons, "campaign_score_reasons")


def campaign_note_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in agents' notes that go with subscribing or with refusing.

    ``word, contacts, subscribers, expected, association``: how many contacts
    have the word in their note, how many of them subscribed, and how many
    would if the word made no difference.  ``association`` is the
    log-likelihood ratio of word and outcome, negative for words that go with
    refusing.  Words are lower-cased and cut at white space.  Contacts without
    note or outcome are left out, and repeated ones count once.
    """
    contacts = read_table(spark, data_dir, TABLE).select("contact_id", "agent_note", "y").where("agent_note is not null and y is not null")
    contacts = contacts.dropDuplicates(["contact_id"]).withColumn("subscribed", (F.col("y") == 1).cast("long"))
    total, subscribed = contacts.agg(F.count("*"), F.coalesce(F.sum("subscribed"), F.lit(0))).first()
    # (?U) lets the pattern know all of Unicode's white space.
    words = F.array_distinct(F.split(F.lower("agent_note"), r"(?U)\s+"))
    counts = contacts.select(F.explode(words).alias("word"), "subscribed").where("word != ''").groupBy("word")
    counts = counts.agg(F.count("*").alias("contacts"), F.sum("subscribed").alias("subscribers"))

    def cell(seen: Column, row: Column, outcome: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen * float(total) / (row * float(outcome)))).otherwise(0.0)

    n, s = F.col("contacts"), F.col("subscribers")
    without, refused = total - n, total - subscribed
    ratio = 2 * (
        cell(s, n, subscribed) + cell(n - s, n, refused)
        + cell(subscribed - s, without, subscribed) + cell(refused - n + s, without, refused)
    )
    expected = n * float(subscribed) / float(total or 1)
    return counts.withColumn("expected", expected).withColumn("association", F.when(s < expected, -ratio).otherwise(ratio))


# Ages outside this range are typing errors.
POSSIBLE_AGES = (1, 120)


def campaign_cleaned_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact with category spellings unified and impossible ages
    emptied; written as a table for later training.

    Category values lose outer spaces and upper case, so ``ADMIN`` and
    `` admin`` become ``admin``.  Missing values stay missing.
    """
    rows = read_table(spark, data_dir, TABLE).dropDuplicates(["contact_id"])
    clean = {c: F.lower(F.trim(c)) for c in CATEGORICAL}
    clean["age"] = F.when(F.col("age").between(*POSSIBLE_AGES), F.col("age"))
    return save_result(spark, rows.withColumns(clean), "campaign_cleaned_contacts")


# SQL stating the expected result (DuckDB, tables as views) for the exact-valued campaign jobs.
CLEANED_CONTACTS_SQL = """
SELECT DISTINCT ON (contact_id) * REPLACE (
  lower(trim(job)) AS job, lower(trim(marital)) AS marital, lower(trim(education)) AS education,
  lower(trim(contact)) AS contact, lower(trim(month)) AS month, lower(trim(poutcome)) AS poutcome,
  CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age)
FROM campaign_contacts
"""

COMPLETE_CONTACTS_SQL = """
SELECT contact_id, CAST(y AS DOUBLE) AS label,
       job, marital, education, contact, month, poutcome,
       age, in_default, balance, housing, loan, day, duration, campaign, pdays, previous
FROM campaign_contacts
WHERE y IS NOT NULL AND job IS NOT NULL AND marital IS NOT NULL AND education IS NOT NULL
  AND contact IS NOT NULL AND month IS NOT NULL AND poutcome IS NOT NULL
  AND age IS NOT NULL AND in_default IS NOT NULL
  AND balance IS NOT NULL AND NOT isnan(balance)
  AND housing IS NOT NULL AND loan IS NOT NULL AND day IS NOT NULL AND duration IS NOT NULL
  AND campaign IS NOT NULL AND pdays IS NOT NULL AND previous IS NOT NULL
"""

SUBSCRIBED_CONTACTS_SQL = f"SELECT * FROM ({COMPLETE_CONTACTS_SQL}) WHERE label = 1.0"

CONTACT_CATEGORY_INDICES_SQL = f"""
WITH complete AS ({COMPLETE_CONTACTS_SQL}),
pairs AS (
  SELECT 'job' AS feature, job AS value FROM complete
  UNION ALL SELECT 'marital', marital FROM complete
  UNION ALL SELECT 'education', education FROM complete
  UNION ALL SELECT 'contact', contact FROM complete
  UNION ALL SELECT 'month', month FROM complete
  UNION ALL SELECT 'poutcome', poutcome FROM complete
)
SELECT feature, value, count(*) AS frequency,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx
FROM pairs
GROUP BY feature, value
"""

CONTACT_SPLIT_SQL = f"""
SELECT contact_id, label,
       CASE WHEN CAST(('0x' || substr(md5('12345:' || CAST(contact_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 / CAST(4294967296 AS DOUBLE) < CAST(0.7 AS DOUBLE)
            THEN 'train' ELSE 'test' END AS part
FROM ({COMPLETE_CONTACTS_SQL})
"""


def _balanced_rows(spark: SparkSession, data_dir: str, train_cap: int, test_cap: int) -> DataFrame:
    """Complete rows of the balanced sample, one row per kept copy, with its part.

    The sample holds at most (classes x caps) rows, so it is broadcast after
    a count confirms it is small; the full table is only filtered against it.
    """
    # Checkpointed (it is small) so the sample is drawn once for both uses below.
    work_root(spark)
    picked = (
        campaign_balanced_sample(spark, data_dir, train_cap, test_cap)
        .select("contact_id", "part")
        .checkpoint(eager=True)
    )
    keys = picked.select("contact_id").distinct()
    rows = join_small(campaign_complete_rows(spark, data_dir), keys, "contact_id", "left_semi")
    return join_small(rows.dropDuplicates(["contact_id"]), picked, "contact_id")


def campaign_balanced_logistic_holdout(
    spark: SparkSession, data_dir: str, train_cap: int = 1000, test_cap: int = 2000
) -> DataFrame:
    """Fit the logistic response model on the class-balanced training sample
    and report confusion cells and accuracy on the balanced test sample.

    Balancing keeps the rare subscribers from being drowned out; the test
    sample is balanced the same way, so accuracy is read against a 50/50
    baseline where both classes have enough rows.
    """
    rows = _balanced_rows(spark, data_dir, train_cap, test_cap)
    model = fit_persisted(
        classifier_pipeline(SPEC, logistic()),
        rows.where(F.col("part") == "train"),
    )
    scored = _scored_test(model, rows.where(F.col("part") == "test"), True)
    return confusion_table(scored)


# Probability cut-offs of the threshold report.
REPORT_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def campaign_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and accuracy of the saved logistic response model on
    the held-out part at cut-offs 0.1 to 0.9.

    Subscribers are rare, so the default 0.5 cut-off finds few of them; the
    report shows what a lower cut-off buys in recall and costs in precision.
    """
    from tabfit.operators.metrics import threshold_table

    model = campaign_logistic_model(spark, data_dir)
    scored = model.transform(_test_rows(spark, data_dir)).withColumn("p1", probability_of_one())
    return threshold_table(scored, REPORT_THRESHOLDS)
