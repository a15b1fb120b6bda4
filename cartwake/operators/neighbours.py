"""Approximate nearest-neighbour search by cosine similarity, with a guaranteed error bound.

Vectors are partitioned into Voronoi cells around sampled pivots, and large cells are split into
tiles of bounded size. Each vector is first compared with its own tile. Cell radii and boundaries
are then used to prune cells that cannot improve on that match by more than the tolerance, and only
the remaining cells are searched. A dense cluster of any size is thus resolved in the first pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.frames import union_all
from cartwake.operators.spreading import spread
from cartwake.workspace import materialize

# Limits the size of the pivot array and cell table, the only data that is collected or broadcast.
MAX_CELLS = 2048
TILE_ROWS = 2048

_TILE_KEYS = ("cell", "query_tile", "member_tile")


def nearest_neighbours(
    vectors: DataFrame, tolerance: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each ``node`` with its approximate nearest ``neighbour``.

    ``vectors`` must be materialized and contain a bigint ``node`` and a unit-length ``vector``.
    No other node's cosine similarity exceeds the neighbour's by more than ``tolerance``.
    """
    num_vectors = vectors.count()
    if num_vectors < 2:
        return vectors.limit(0).select("node", F.col("node").alias("neighbour"))
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(
        min(MAX_CELLS, math.isqrt(num_vectors))
    )
    pivots = np.array(sample.select("vector").toArrow()["vector"].to_pylist())

    members = materialize(_assign_cells(vectors, pivots))
    cells = materialize(
        members.groupBy("cell").agg(
            F.max("angle").alias("radius"),
            F.ceil(F.count("*") / tile_rows).alias("member_tiles"),
        )
    )
    radii = np.full(len(pivots), -np.inf)
    cell_stats = cells.toArrow()
    radii[cell_stats["cell"].to_numpy()] = cell_stats["radius"].to_numpy()

    tile_id = _node_tile_id("member_tiles")
    tiled_members = members.join(cells, "cell").withColumns(
        dict.fromkeys(_TILE_KEYS[1:], tile_id)
    )
    first_pass_matches = materialize(_compare_tiles(tiled_members, tiled_members))
    queries = members.join(first_pass_matches, "node", "left").fillna(
        {"cosine": -math.inf}
    )
    routed_queries = materialize(_candidate_cells(queries, pivots, radii, tolerance))
    second_pass_matches = _search_cells(routed_queries, members, cells, tile_rows)
    return (
        first_pass_matches.unionByName(second_pass_matches)
        .groupBy("node")
        .agg(F.max_by("neighbour", F.struct("cosine", "neighbour")).alias("neighbour"))
    )


def _node_tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(tile_count_col))


def _explode_tile_ids(tile_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1))


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_nearest_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cosines = np.stack(batch["vector"]) @ pivots.T
            angles = np.arccos(cosines.max(axis=1).clip(-1, 1))
            yield batch.assign(cell=cosines.argmax(axis=1), angle=angles)

    schema = "node BIGINT, vector ARRAY<DOUBLE>, cell BIGINT, angle DOUBLE"
    return vectors.select("node", "vector").mapInPandas(assign_nearest_pivot, schema)


def _candidate_cells(
    queries: DataFrame, pivots: np.ndarray, radii: np.ndarray, tolerance: float
) -> DataFrame:
    """Pair each query with every cell that could improve its ``cosine`` by over ``tolerance``."""

    def route_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cosines = (np.stack(batch["vector"]) @ pivots.T).clip(-1, 1)
            min_angles = np.maximum(
                np.arccos(cosines) - radii, _boundary_angles(cosines, pivots)
            )
            upper_bounds = np.cos(min_angles.clip(0, np.pi))
            is_candidate = upper_bounds > batch[["cosine"]].to_numpy() + tolerance
            cells = pd.Series(
                [np.flatnonzero(row) for row in is_candidate], index=batch.index
            )
            yield batch[["node", "vector"]].assign(cells=cells)

    routed = queries.mapInPandas(
        route_queries, "node BIGINT, vector ARRAY<DOUBLE>, cells ARRAY<BIGINT>"
    )
    return routed.select("node", "vector", F.explode("cells").alias("cell"))


def _boundary_angles(cosines: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return each vector's angle to the bisector of its nearest pivot and each other pivot.

    This is a lower bound on the angle to the other cell, even if outliers inflate its radius.
    """
    squared_distances = 2 - 2 * pivots[cosines.argmax(axis=1)] @ pivots.T
    margins = cosines.max(axis=1, keepdims=True) - cosines
    return np.arcsin((margins / np.sqrt(squared_distances.clip(min=1e-6))).clip(max=1))


def _search_cells(
    queries: DataFrame, members: DataFrame, cells: DataFrame, tile_rows: int
) -> DataFrame:
    """Compare each query with all members of its candidate cell."""
    tile_counts = (
        queries.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("query_tiles"))
        .join(cells, "cell")
    )
    return _compare_tiles(
        queries.join(F.broadcast(tile_counts), "cell").withColumns(
            {
                "query_tile": _node_tile_id("query_tiles"),
                "member_tile": _explode_tile_ids("member_tiles"),
            }
        ),
        members.join(F.broadcast(tile_counts), "cell").withColumns(
            {
                "query_tile": _explode_tile_ids("query_tiles"),
                "member_tile": _node_tile_id("member_tiles"),
            }
        ),
    )


def _compare_tiles(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Return each query's nearest ``neighbour`` and ``cosine`` per tile, excluding self-matches."""

    def find_best_matches(tile: pd.DataFrame) -> pd.DataFrame:
        query_pdf = tile[tile["is_query"]]
        member_pdf = tile[~tile["is_query"]].sort_values("node")
        if query_pdf.empty or member_pdf.empty:
            return pd.DataFrame()
        nodes = query_pdf["node"].to_numpy()
        candidates = member_pdf["node"].to_numpy()
        cosines = np.stack(query_pdf["vector"]) @ np.stack(member_pdf["vector"]).T
        cosines[nodes[:, None] == candidates] = -np.inf
        best = {
            "cosine": cosines.max(axis=1),
            "neighbour": candidates[cosines.argmax(axis=1)],
        }
        return pd.DataFrame({"node": nodes, **best})[np.isfinite(best["cosine"])]

    tagged_dfs = (
        df.select(*_TILE_KEYS, "node", "vector", F.lit(is_query).alias("is_query"))
        for df, is_query in ((queries, True), (members, False))
    )
    tiles = spread(union_all(tagged_dfs), *_TILE_KEYS).groupBy(*_TILE_KEYS)
    return tiles.applyInPandas(
        find_best_matches, "node BIGINT, cosine DOUBLE, neighbour BIGINT"
    )
