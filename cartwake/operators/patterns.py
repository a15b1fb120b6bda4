"""Frequent patterns of bounded length, mined with MLlib's PrefixSpan."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.spreading import spread
from cartwake.workspace import materialize, materialize_with_metrics

# PrefixSpan mines a prefix in a single task once its projected database has at most this many
# items. Larger projected databases are processed across the cluster.
MAX_ITEMS_PER_TASK = 2_000_000


def frequent_patterns(
    sequences: DataFrame, max_length: int, min_count: int, min_support: float
) -> DataFrame:
    """Return each ``pattern`` that meets both thresholds, with its ``count`` and ``support``.

    ``sequences`` has a unique ``id`` and a ``sequence``, an array of itemsets (arrays of
    co-occurring items). Single-itemset sequences yield frequent itemsets. Unlike FP-growth, mining
    stops at ``max_length`` items, so a few long, identical inputs cannot cause a combinatorial
    explosion.
    """
    sequences, metrics = materialize_with_metrics(sequences, total=F.count("*"))
    total = metrics["total"]
    required_count = max(min_count, math.ceil(Fraction(str(min_support)) * total))
    if required_count > total:
        patterns = sequences.limit(0).select(
            "sequence", F.lit(0).cast("long").alias("freq")
        )
    else:
        prefix_span = PrefixSpan(
            # Subtract 0.5 so that PrefixSpan rounds up to exactly the required count.
            minSupport=(required_count - 0.5) / total,
            maxPatternLength=max_length,
            maxLocalProjDBSize=MAX_ITEMS_PER_TASK,
        )
        patterns = materialize(
            prefix_span.findFrequentSequentialPatterns(spread(sequences, "id"))
        )
    return patterns.toDF("pattern", "count").withColumn(
        "support", F.col("count") / max(total, 1)
    )
