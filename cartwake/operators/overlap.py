"""Set intersection and similarity, using one row per element so no set has to fit in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.joins import lookup_join
from cartwake.operators.spreading import tiled_join
from cartwake.workspace import materialize

# A pair with Jaccard similarity 0.7 matches in at least one band with probability 99.6%.
MINHASH_BANDS = 20
MINHASHES_PER_BAND = 4


def set_size_struct() -> Column:
    """Return a struct of a set's ``size`` and ``owner``, which sorts smaller sets first."""
    return F.struct("size", "owner")


def intersection_sizes(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the intersection size of each distinct unordered pair, omitting disjoint pairs.

    ``pairs`` has two :func:`set_size_struct` columns, ``a`` and ``b``; ``elements`` has distinct
    ``owner`` and ``element`` rows. Elements of the smaller set are looked up in the larger, so the
    cost per pair is bounded by the smaller set.
    """
    canonical_pairs = (
        pairs.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b").distinct()
    )
    probe_elements = lookup_join(
        canonical_pairs.withColumn("owner", F.col("a.owner")), elements, ["owner"]
    )
    return (
        probe_elements.withColumn("owner", F.col("b.owner"))
        .join(elements, ["owner", "element"], "left_semi")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_count"))
    )


def similar_sets(
    elements: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Find pairs ``owner_a < owner_b`` with a Jaccard ``similarity`` of at least ``min_similarity``.

    Identical sets are deduplicated by a 128-bit fingerprint, so they always match and are searched
    only once regardless of the number of owners. Other candidate pairs come from MinHash LSH, which
    can produce a few false negatives, and are then verified exactly.
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "element")).alias(f"h{seed}")
        for seed in (0, 1)
    )
    owner_fingerprints = materialize(
        elements.groupBy("owner")
        .agg(F.count("*").alias("size"), F.struct(*digests).alias("fingerprint"))
        .where(F.col("size") >= min_size)
    )
    distinct_sets = materialize(
        owner_fingerprints.groupBy("size", "fingerprint").agg(
            F.min("owner").alias("owner"), F.count("*").alias("copies")
        )
    )
    distinct_set_elements = materialize(
        elements.join(distinct_sets, "owner", "left_semi")
    )
    candidates = _lsh_candidate_pairs(distinct_set_elements).where(
        F.col("a.size") / F.col("b.size") >= min_similarity
    )
    shared_count = F.col("shared_count")
    identical_pairs = distinct_sets.where(F.col("copies") > 1).select(
        set_size_struct().alias("a"),
        set_size_struct().alias("b"),
        F.col("size").alias("shared_count"),
    )
    similar_pairs = (
        intersection_sizes(candidates, distinct_set_elements)
        .unionByName(identical_pairs)
        .withColumn(
            "similarity",
            shared_count / (F.col("a.size") + F.col("b.size") - shared_count),
        )
        .where(F.col("similarity") >= min_similarity)
    )
    set_owners = owner_fingerprints.join(
        distinct_sets.select(
            "size", "fingerprint", "copies", set_size_struct().alias("set")
        ),
        ["size", "fingerprint"],
    )
    return _expand_to_owner_pairs(similar_pairs, set_owners, distinct_sets)


def _lsh_candidate_pairs(elements: DataFrame) -> DataFrame:
    """Return set pairs ``a < b`` whose MinHash signatures match in at least one band."""
    seeds = range(MINHASH_BANDS * MINHASHES_PER_BAND)
    minhash_exprs = [f"min(xxhash64({seed}, element))" for seed in seeds]
    band_hashes = (
        F.expr(
            f"xxhash64({', '.join(minhash_exprs[start : start + MINHASHES_PER_BAND])})"
        )
        for start in seeds[::MINHASHES_PER_BAND]
    )
    bucket_entries = materialize(
        elements.groupBy("owner")
        .agg(F.count("*").alias("size"), F.array(*band_hashes).alias("bands"))
        .select(set_size_struct().alias("a"), F.explode("bands").alias("band"))
    )
    bucket_sizes = (
        bucket_entries.groupBy("band")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    collisions = lookup_join(bucket_entries, bucket_sizes, ["band"])
    pairs = tiled_join(
        collisions, collisions.withColumnRenamed("a", "b"), ["band"], "crowd", "b"
    )
    return pairs.where(F.col("a") < F.col("b"))


def _expand_to_owner_pairs(
    set_pairs: DataFrame, set_owners: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Expand pairs of deduplicated sets into pairs of their owners."""
    left = set_pairs.join(
        distinct_sets.select(set_size_struct().alias("b"), "copies"), "b"
    ).join(
        set_owners.select(F.col("set").alias("a"), F.col("owner").alias("left")), "a"
    )
    right = set_owners.select(
        F.col("set").alias("b"), "copies", F.col("owner").alias("right")
    )
    return (
        tiled_join(left, right, ["b"], "copies", "right")
        .where((F.col("a") != F.col("b")) | (F.col("left") < F.col("right")))
        .select(
            F.least("left", "right").alias("owner_a"),
            F.greatest("left", "right").alias("owner_b"),
            "shared_count",
            "similarity",
        )
    )
