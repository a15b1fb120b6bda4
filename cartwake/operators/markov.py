"""Absorbing Markov chains of observed behaviour, where every walk ends in success or failure."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.frames import create_literal_df, union_all
from cartwake.operators.joins import lookup_join
from cartwake.operators.ranking import RANK, number_rows
from cartwake.operators.spreading import spread
from cartwake.workspace import (
    LoopState,
    materialize,
    materialize_with_metrics,
    distribute_package,
)

START = "start"
SUCCESS = "success"
FAILURE = "failure"
# Side length of a transition matrix tile. At this size, each tile takes 2 MB.
STATES_PER_TILE = 512

_START_NO, _SUCCESS_NO = 0, 1
_TILES_SCHEMA = "down BIGINT, across BIGINT, cells BINARY"
_STATE_PREFIX = "="


def encode_state(value: Column | str) -> Column:
    """Encode a value, such as a page or ad, as a state that can't collide with built-in states."""
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(_STATE_PREFIX), value.cast("string"))


def decode_state(column: str) -> Column:
    """Return a state's original value as a string, or null for built-in states."""
    return F.when(F.col(column).startswith(_STATE_PREFIX), F.substr(column, F.lit(2)))


def _compute_fundamental_matrix(transition_matrix: np.ndarray) -> np.ndarray:
    """Invert ``I - transition_matrix`` by eliminating one state at a time.

    LAPACK is avoided because its thread pool can deadlock in a process that has forked a JVM.
    """
    visits = transition_matrix.copy()
    for state in range(len(visits)):
        visits += np.outer(visits[:, state], visits[state] / (1 - visits[state, state]))
    return np.eye(len(visits)) + visits


def _decode_tile(cells: bytes) -> np.ndarray:
    values = np.frombuffer(cells)
    return values.reshape(math.isqrt(len(values)), -1)


def _to_transition_tiles(transitions: DataFrame, tile_size: int) -> DataFrame:
    """Pack (``origin``, ``target``, ``share``) rows into matrix tiles, omitting all-zero tiles."""

    def build_tile(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        tile = np.zeros((tile_size, tile_size))
        tile[entries["origin"] % tile_size, entries["target"] % tile_size] = entries[
            "share"
        ]
        return pd.DataFrame([(*key, tile.tobytes())])

    with_tile_keys = transitions.selectExpr(
        "*", f"origin div {tile_size} AS down", f"target div {tile_size} AS across"
    )
    return with_tile_keys.groupBy("down", "across").applyInPandas(
        build_tile, _TILES_SCHEMA
    )


def _eliminate_block(tiles: DataFrame, pivot_block: int, num_blocks: int) -> DataFrame:
    """Run one block elimination step, adding walks of any length through ``pivot_block``."""

    def solve_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visits = [
                _compute_fundamental_matrix(_decode_tile(cells)).tobytes()
                for cells in batch["cells"]
            ]
            yield batch.assign(cells=visits)

    def update_tile(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tiles_by_role = dict(
            zip(group["role"], map(_decode_tile, group["cells"]), strict=True)
        )
        terms = [tiles_by_role["known"]] if "known" in tiles_by_role else []
        if "enter" in tiles_by_role and "leave" in tiles_by_role:
            pivot_visits = tiles_by_role.get(
                "stay", np.eye(len(tiles_by_role["enter"]))
            )
            terms.append(tiles_by_role["enter"] @ pivot_visits @ tiles_by_role["leave"])
        return pd.DataFrame([(*key, sum(terms).tobytes())] if terms else [])

    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    in_pivot_column = F.col("across") == pivot_block
    in_pivot_row = F.col("down") == pivot_block
    solved_pivot = tiles.where(in_pivot_column & in_pivot_row).mapInPandas(
        solve_pivot, _TILES_SCHEMA
    )
    operands_by_role = {
        "known": tiles,
        "enter": tiles.where(in_pivot_column).withColumn("across", all_blocks),
        "leave": tiles.where(in_pivot_row).withColumn("down", all_blocks),
        "stay": spread(solved_pivot.withColumn("down", all_blocks), "down").withColumn(
            "across", all_blocks
        ),
    }
    operands = union_all(
        df.withColumn("role", F.lit(role)) for role, df in operands_by_role.items()
    )
    return (
        spread(operands, "down", "across")
        .groupBy("down", "across")
        .applyInPandas(update_tile, _TILES_SCHEMA)
    )


def _extract_fundamental_vectors(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Extract the start row, success column and diagonal used to compute the probabilities."""
    for batch in batches:
        for block_row, block_column, cells in batch.itertuples(index=False):
            tile = _decode_tile(cells)
            vectors = (
                ("from_start", block_row == 0, block_column, tile[_START_NO]),
                ("to_success", block_column == 0, block_row, tile[:, _SUCCESS_NO]),
                ("returns", block_row == block_column, block_row, tile.diagonal()),
            )
            for vector_name, is_in_tile, block, values in vectors:
                if is_in_tile:
                    state_indices = block * len(tile) + np.arange(len(tile))
                    yield pd.DataFrame(
                        {"number": state_indices, "line": vector_name, "value": values}
                    )


class AbsorbingChain:
    """A first-order Markov chain estimated from ``state`` to ``next_state`` transitions.

    Chains of any size are solved exactly by distributed block elimination. The transition matrix
    is split into tiles, and each iteration eliminates one block of states. This takes one
    iteration per ``states_per_tile`` states, regardless of walk length.
    """

    def __init__(self, transitions: DataFrame, states_per_tile: int = STATES_PER_TILE):
        self._spark = transitions.sparkSession
        self._counts = materialize(transitions.groupBy("state", "next_state").count())
        self.visits, metrics = materialize_with_metrics(
            self._counts.groupBy("state").agg(F.sum("count").alias("visit_count")),
            states=F.count("*") + 2,
        )
        self._blocks = math.ceil(metrics["states"] / states_per_tile)
        self._side = max(math.ceil(metrics["states"] / self._blocks), 2)

    def success_chances(self) -> DataFrame:
        """Return the probability (``chance``) that a walk from each ``state`` ends in success."""
        return self._chances(F.col("to_success"))

    def visit_chances(self) -> DataFrame:
        """Return the probability (``chance``) of ever reaching each ``state`` from the start."""
        hitting_probability = F.col("from_start") / (1 + F.col("returns"))
        return self._chances(
            F.when(F.col("state") == START, 1.0).otherwise(hitting_probability)
        )

    def _chances(self, probability: Column) -> DataFrame:
        state_stats = self.visits.join(self._solved, "state", "left").fillna(0.0)
        return state_stats.select(
            "state", F.least(probability, F.lit(1.0)).alias("chance")
        )

    @cached_property
    def _solved(self) -> DataFrame:
        """Expected visit counts per state: ``from_start``, ``to_success`` and ``returns``."""
        distribute_package(self._spark)
        reserved_states = [(START, _START_NO), (SUCCESS, _SUCCESS_NO)]
        ranked_states = number_rows(
            self.visits.where(F.col("state") != START), [], ["state"]
        )
        state_indices = materialize(
            create_literal_df(
                self._spark, reserved_states, "state STRING, number BIGINT"
            ).union(ranked_states.select("state", F.col(RANK) + 1))
        )
        origins = self.visits.join(state_indices.toDF("state", "origin"), "state")
        transitions = lookup_join(
            self._counts, state_indices.toDF("next_state", "target"), ["next_state"]
        )
        probability = F.col("count") / F.col("visit_count")
        transitions = lookup_join(transitions, origins, ["state"]).withColumn(
            "share", probability
        )

        loop_state = LoopState()
        tiles = loop_state.save(
            _to_transition_tiles(
                transitions.select("origin", "target", "share"), self._side
            )
        )
        for block in range(self._blocks):
            tiles = loop_state.save(_eliminate_block(tiles, block, self._blocks))
        vectors = tiles.mapInPandas(
            _extract_fundamental_vectors, "number BIGINT, line STRING, value DOUBLE"
        )
        by_state = vectors.groupBy("number").pivot(
            "line", ["from_start", "to_success", "returns"]
        )
        solution = materialize(by_state.sum("value").join(state_indices, "number"))
        loop_state.discard()
        return solution
