"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and the corpus into shards, both of bounded size, and each task
multiplies one block by one shard. Neither side is broadcast, so both can be arbitrarily large. The
per-shard top-k lists are then merged with a tree reduction.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartwake.llm.arrays import lengths_to_segment_ids, concat_ranges
from cartwake.llm.columns import int_div, get_shuffle_partitions
from cartwake.workspace import distribute_package

# Maximum vector components per block or shard: 16 MB as doubles.
BLOCK_VALUES = 2_000_000
MERGE_FAN_IN = 32
# Score tile dimensions (queries x candidates), sized to fit in the CPU cache.
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_TOP_K_SCHEMA = (
    "query_id BIGINT, query_hash BIGINT, shard BIGINT, id BIGINT, score BIGINT"
)
_INT64_MAX = 2**63 - 1
_NO_SCORE = -(2**63)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    limit = float(2**62)
    quantized = F.transform(
        doubles,
        lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(limit)), F.lit(-limit))),
    )
    return F.when(is_finite, quantized)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_values: int = BLOCK_VALUES,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` candidates per ``query_id``.

    Vectors must contain integers; see :func:`quantize`. Scores are exact and saturate at the 64-bit
    integer limits. Ties are broken by the smaller id. With ``skip_own_id``, candidates that have
    the query's id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates are listed separately. Identical queries are deduplicated, while queries
    that share only an id each get their own results. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError(
            "k must be at least 1, and lists must be merged at least two at a time"
        )
    distribute_package(corpus.sparkSession)
    queries = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    corpus = _filter_valid_vectors(corpus, id_column, vector_column)
    (query_rows, query_width), (corpus_rows, width) = _get_shape(queries), _get_shape(
        corpus
    )
    width = max(min(query_width, width), 1)
    num_blocks = max(math.ceil(query_rows * width / block_values), 1)
    shards_for_parallelism = min(
        get_shuffle_partitions(corpus) // num_blocks, corpus_rows // _TILE_CANDIDATES
    )
    num_shards = max(
        math.ceil(corpus_rows * width / block_values), shards_for_parallelism, 1
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k, width, skip_own_id)

    shard_top_k = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            _partition_and_replicate(
                _limit_duplicates(corpus, k), "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(search, _TOP_K_SCHEMA)
    )
    return _merge(shard_top_k, num_shards, k, fan_in)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = vectors.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    if dict(vectors.dtypes)["vector"] in ("array<float>", "array<double>"):
        raise TypeError(f"{vector_column} must hold integers; quantize it first")
    is_valid = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.where(is_valid).withColumn(
        "vector", F.col("vector").cast("array<long>")
    )


def _limit_duplicates(corpus: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row; extras cannot reach the top k and skew one shard."""
    counts_df = corpus.groupBy("id", "vector").count()
    num_copies = F.least("count", F.lit(k)).cast("int")
    return counts_df.select(
        F.explode(F.array_repeat("id", num_copies)).alias("id"), "vector"
    )


def _get_shape(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition one side and replicate it for every partition of the other side."""
    row_hash = F.xxhash64("id", "vector")
    return vectors.select(
        *(
            "id",
            "vector",
            row_hash.alias("hash"),
            F.pmod(row_hash, F.lit(num_partitions)).alias(partition_column),
        ),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))).alias(
            replica_column
        ),
    ).groupBy("block", "shard")


def _to_matrix(vectors: pa.Table, width: int) -> np.ndarray:
    """Stack vectors as rows, dropping components past ``width``, where the other side is zero."""
    list_array = vectors["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    row = lengths_to_segment_ids(lengths)
    column = concat_ranges(0, lengths)
    in_bounds = column < width
    matrix = np.zeros((len(list_array), width), np.int64)
    matrix[row[in_bounds], column[in_bounds]] = list_array.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if all partial sums fit, else Python integers."""
    left = queries.astype(float)
    right = candidates.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**53:
        return (left @ right.T).astype(np.int64)
    exact_scores = queries.astype(object) @ candidates.astype(object).T
    return exact_scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest scores, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_greater = scores > kth_score
    is_tied = scores == kth_score
    return is_greater | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_greater.sum(axis=1, keepdims=True)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, width: int, skip_own_id: bool
) -> pa.Table:
    queries = _to_matrix(block, width)
    candidates = _to_matrix(shard, width)
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    top_scores = np.full((len(queries), k), _NO_SCORE)
    top_ids = np.zeros_like(top_scores)
    for row_start in range(0, len(queries), _TILE_QUERIES):
        rows = slice(row_start, row_start + _TILE_QUERIES)
        for column_start in range(0, len(candidates), _TILE_CANDIDATES):
            columns = slice(column_start, column_start + _TILE_CANDIDATES)
            tile = _compute_inner_products(queries[rows], candidates[columns])
            if skip_own_id:
                tile[query_ids[rows, None] == candidate_ids[columns]] = _NO_SCORE
            # Put the running top k first: they have the smaller ids and must win ties.
            scores = np.hstack([top_scores[rows], tile])
            ids = np.hstack(
                [top_ids[rows], np.broadcast_to(candidate_ids[columns], tile.shape)]
            )
            is_top_k = _top_k_mask(scores, k)
            top_scores[rows], top_ids[rows] = scores[is_top_k].reshape(-1, k), ids[
                is_top_k
            ].reshape(-1, k)
    has_score = top_scores != _NO_SCORE
    query_keys = block.select(["id", "hash", "shard"]).take(np.nonzero(has_score)[0])
    columns = [*query_keys.columns, top_ids[has_score], top_scores[has_score]]
    return pa.table(columns, ["query_id", "query_hash", "shard", "id", "score"])


def _merge(top_k_df: DataFrame, num_shards: int, k: int, fan_in: int) -> DataFrame:
    """Merge each query's per-shard top-k lists, ``fan_in`` at a time, until one remains."""
    entries = F.collect_list(F.struct((-F.col("score")).alias("cost"), "id"))
    while True:
        num_shards = math.ceil(num_shards / fan_in)
        top_k_df = (
            top_k_df.groupBy(
                "query_id", "query_hash", int_div(F.col("shard"), fan_in).alias("shard")
            )
            .agg(F.slice(F.sort_array(entries), 1, k).alias("best"))
            .select(
                "query_id",
                "query_hash",
                "shard",
                F.posexplode("best").alias("place", "entry"),
            )
            .withColumns({"id": F.col("entry.id"), "score": -F.col("entry.cost")})
        )
        if num_shards == 1:
            ranked_df = top_k_df.select("query_id", F.col("place") + 1, "id", "score")
            return ranked_df.toDF("query_id", "rank", "vec_id", "score")
