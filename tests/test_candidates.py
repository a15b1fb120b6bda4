"""Tests for partitioning recommendation candidates across tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwake.operators.frames import create_literal_df
from cartwake.plans.models import recommendations
from tests.support import rows


def test_partition_count_scales_with_candidates_without_changing_scores(
    spark, monkeypatch
):
    click_rows = [(user, (user + i) % 40, i) for user in range(200) for i in range(3)]
    schema = "user_id BIGINT, product_id BIGINT, click_category_id BIGINT"
    clicks = create_literal_df(spark, click_rows, schema)
    expected = rows(recommendations.scored_candidates(clicks, 10))

    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 500)
    candidates = recommendations.scored_candidates(clicks, 10)
    partition_sizes = (
        candidates.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert rows(candidates) == expected and len(expected) >= 2000
    assert max(size for _, size in rows(partition_sizes)) <= 500
