"""Splits, capped samples and global numbering: laws and brute-force checks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabfit.operators.sampling import assign_split, capped_sample, number_rows
from tabfit.plans import campaign


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 1 is one record repeated 3000 times (a hot key), class 1
    # is rare, and keys 2..4001 appear once each.
    rows = [(1, 0.0)] * 3000 + [(k, 1.0 if k % 20 == 0 else 0.0) for k in range(2, 4002)]
    return spark.createDataFrame(rows, "k long, label double")


def test_split_ignores_partitioning(spark, skewed):
    a = assign_split(skewed, "k").groupBy("part").count().collect()
    b = assign_split(skewed.repartition(7, "label"), "k").groupBy("part").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    parts = assign_split(skewed, "k").groupBy("k").agg(F.countDistinct("part").alias("n"))
    assert parts.where("n > 1").count() == 0


def test_split_shares_within_bounds(spark, medium_dir):
    parts = campaign.campaign_train_test_split(spark, medium_dir).toPandas()
    n = len(parts)
    share = (parts.part == "train").mean()
    assert abs(share - 0.7) <= 4 * (0.21 / n) ** 0.5
    for _, grp in parts.groupby("label"):
        m = len(grp)
        assert abs((grp.part == "train").mean() - 0.7) <= 4 * (0.21 / m) ** 0.5


@pytest.mark.parametrize("cap0,cap1", [(500, 50), (10, 10), (5000, 5000), (3500, 1)])
def test_capped_sample_counts(spark, skewed, cap0, cap1):
    caps = {0.0: cap0, 1.0: cap1}
    picked = capped_sample(skewed, ["label"], "k", F.when(F.col("label") == 0, caps[0]).otherwise(caps[1]), seed=12345).collect()
    available = Counter(r.label for r in skewed.collect())
    got = Counter(r.label for r in picked)
    for label, cap in caps.items():
        assert got[label] == min(cap, available[label])
    # Copies of a record are numbered 1..m with no gaps, and no key is invented.
    per_key = Counter(r.k for r in picked)
    copies = {}
    for r in picked:
        copies.setdefault(r.k, set()).add(r.copy_no)
    for k, seen in copies.items():
        assert seen == set(range(1, per_key[k] + 1))
    assert set(per_key) <= {r.k for r in skewed.collect()}


def test_capped_sample_is_repeatable(spark, skewed):
    def pick():
        return sorted(
            (r.k, r.copy_no)
            for r in capped_sample(skewed, ["label"], "k", 100, seed=1).collect()
        )

    assert pick() == pick()


def test_number_rows_is_a_permutation(spark, skewed):
    numbered = number_rows(skewed.withColumn("o", F.col("k") % 7), ["o", "k"]).toPandas()
    assert sorted(numbered.position) == list(range(1, len(numbered) + 1))
    ordered = numbered.sort_values("position")
    keys = list(zip(ordered.o, ordered.k))
    assert keys == sorted(keys)


def test_balanced_sample_laws(spark, small_dir):
    sample = campaign.campaign_balanced_sample(spark, small_dir).toPandas()
    parts = campaign.campaign_train_test_split(spark, small_dir).toPandas()
    caps = {"train": 1000, "test": 2000}
    available = parts.groupby(["part", "label"]).size()
    got = sample.groupby(["part", "label"]).size()
    for (part, label), count in available.items():
        assert got.get((part, label), 0) == min(caps[part], count)
    for part, grp in sample.groupby("part"):
        assert sorted(grp.position) == list(range(1, len(grp) + 1))
    assert not set(sample[sample.part == "train"].contact_id) & set(sample[sample.part == "test"].contact_id)
    lookup = parts.drop_duplicates("contact_id").set_index("contact_id")
    assert (lookup.loc[sample.contact_id, "part"].to_numpy() == sample.part.to_numpy()).all()


def test_shuffled_rows_laws(spark, small_dir):
    a = campaign.campaign_shuffled_rows(spark, small_dir).toPandas()
    b = campaign.campaign_shuffled_rows(spark, small_dir).toPandas()
    complete = campaign.campaign_complete_rows(spark, small_dir).toPandas()
    assert sorted(a.position) == list(range(1, len(complete) + 1))
    assert Counter(a.contact_id) == Counter(complete.contact_id)
    assert list(a.sort_values("position").contact_id) == list(b.sort_values("position").contact_id)


def test_positive_and_negative_rows_make_the_whole(spark, odd_dir):
    whole = campaign.campaign_complete_rows(spark, odd_dir)
    ones = campaign.campaign_positive_contacts(spark, odd_dir)
    zeros = campaign.campaign_positive_contacts(spark, odd_dir, label=0)
    assert ones.count() + zeros.count() == whole.count()
    assert ones.unionByName(zeros).exceptAll(whole).count() == 0


def test_text_labels_and_unused_gaps(spark):
    from tabfit.operators.prepare import complete_rows

    # Made-up rows: a yes/no label, a NaN feature, a gap in an unused column.
    df = spark.createDataFrame(
        [(1, "yes", 1.0, None), (2, "no", 2.0, "x"), (3, "yes", float("nan"), "y"), (4, None, 1.0, "z")],
        "id long, answer string, x double, note string",
    )
    got = complete_rows(df, "answer", ["x"], key="id", positive="yes").orderBy("id").collect()
    assert [(r.id, r.label, r.x) for r in got] == [(1, 1.0, 1.0), (2, 0.0, 2.0)]
    wider = complete_rows(df, "answer", ["x"], key="id", check=["note"], positive="yes").collect()
    assert [r.id for r in wider] == [2]


def test_split_hash_matches_md5_by_hand(spark):
    import hashlib

    keys = [0, 1, 7, 123456789, 1000000000000003, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.part for r in assign_split(df, "k", seed=12345).collect()}
    for k in keys:
        u = int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[k] == ("train" if u < 0.7 else "test")


def test_number_rows_when_every_row_ties(spark, skewed):
    # Every row has the same order value: the worst case for a range partitioner.
    numbered = number_rows(skewed.withColumn("o", F.lit(0)), ["o"]).toPandas()
    assert sorted(numbered.position) == list(range(1, len(numbered) + 1))
    assert Counter(numbered.k) == Counter(r.k for r in skewed.collect())


def test_concat_keeps_duplicates(spark):
    from tabfit.operators.sampling import concat

    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k long")
    assert sorted(tuple(r) for r in concat(a, b).collect()) == [(1, "x")] * 3


def test_join_small_broadcasts_only_when_counted_small(spark):
    from tabfit.operators.prepare import join_small

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(0, 100, 10).withColumnRenamed("id", "k")
    both = join_small(big, small, "k")
    neither = join_small(big, small, "k", max_rows=3)
    assert sorted(r.k for r in both.collect()) == list(range(0, 100, 10))
    assert sorted(r.k for r in neither.collect()) == list(range(0, 100, 10))
    assert "broadcast" in both._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in neither._jdf.queryExecution().logical().toString().lower()


def test_capped_sample_of_very_many_groups(spark):
    rows = spark.range(400_000).selectExpr("if(id < 100000, id, id % 10) class", "id k", "string(id % 7) other")
    picked = capped_sample(rows, ["class"], "k", F.when(F.col("class") < 5, 20).otherwise(3), seed=4)
    sizes = picked.groupBy("class").count().groupBy("count").agg(F.count("*").alias("n")).collect()
    assert {r["count"]: r["n"] for r in sizes} == {20: 5, 3: 5, 1: 99_990}
