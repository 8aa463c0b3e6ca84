"""Scores of capture days: their quality, and that no later label reaches them."""

from __future__ import annotations

import os

from flowgraph.plans import day_scores
from pyspark.sql import functions as F


def test_attacks_score_higher(spark, data_root):
    rows = day_scores.next_day_attack_scores(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert rows["attack_score"].notna().all() and rows["file_rank"].min() == 2
    assert (rows.groupby(["file_id", "line_no"])["attack_score"].nunique() == 1).all()
    right = pairs = 0.0
    for _, day in rows.groupby("file_id"):
        ranks, attack = day["attack_score"].rank(), day["label_bin"] == 1
        right += ranks[attack].sum() - attack.sum() * (attack.sum() + 1) / 2
        pairs += attack.sum() * (~attack).sum()
    assert right / pairs >= 0.8


def test_scores_ignore_labels_of_the_same_and_later_days(spark):
    slots = day_scores.FEATURES
    rows = [(day, n % 3 % 2, [(n * (k + 1) + day) % 7 for k in range(slots)]) for day in range(1, 6) for n in range(40)]
    lines = spark.createDataFrame(rows, "file_rank int, label_bin int, buckets array<int>").withColumn("n", F.monotonically_increasing_id())

    def scores(table):
        return {row["n"]: row["attack_score"] for row in day_scores.score_by_earlier_days(table).where("file_rank <= 3").collect()}

    lines = lines.cache()
    flipped = lines.withColumn("label_bin", F.when(F.col("file_rank") >= 3, 1 - F.col("label_bin")).otherwise(F.col("label_bin")))
    found = scores(lines)
    assert len(found) == 80 and scores(flipped) == found
    earlier = lines.withColumn("label_bin", F.when(F.col("file_rank") == 1, 1 - F.col("label_bin")).otherwise(F.col("label_bin")))
    assert scores(earlier) != found
