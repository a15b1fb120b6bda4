"""Near-duplicate detection and clustering using an exact Jaccard self-join on word shingles.

1. Count shingles across all documents in a fixed-size hash table and order them rarest first.
   Any two similar sets then share a token in their prefixes.
2. Shuffle the prefix tokens into posting lists. Size and position filters prune entries with no
   possible match, which is most of them.
3. Merge posting lists with the same minimum text key into a *candidate group* (the ``circle``
   column). Only then are texts shuffled to their groups, and large groups are split into tiles of
   bounded size.
4. Join each tile with :mod:`cartwake.llm.skip_join`. Tiles emit link counts and a spanning forest,
   never the pairs, and connected components merges the forests.

Identical texts are deduplicated into one *node*, identified by their minimum id and the text hash.
A split group is first compared with its *pivot*, the text whose key is the group id, and pairs
whose result can be inferred from the pivot comparisons are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import (
    lengths_to_offsets,
    changes,
    lengths_to_segment_ids,
    concat_ranges,
    segmented_running_max,
    iter_text_slices,
)
from cartwake.llm.columns import (
    MAX_ID,
    null_to_max_id,
    null_to_empty,
    with_working_columns,
    get_shuffle_partitions,
)
from cartwake.llm.exchange import (
    PACKED_SCHEMA,
    pack_records,
    settle,
    sum_over_batches,
    unpack_records,
)
from cartwake.llm.shingles import CELL_BITS, JaccardThreshold, cells, build_shingle_sets
from cartwake.llm.skip_join import TokenSets, find_similar_sets
from cartwake.operators.graph import connected_components
from cartwake.operators.joins import lookup_join, with_membership_flag
from cartwake.workspace import materialize, distribute_package

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# A tile holds two blocks of about this many tokens; each set adds a fixed overhead.
BLOCK_TOKENS = 400_000
_SET_OVERHEAD = 200
# Target entries per bucket. Posting lists that may exceed one salt's share of it are salted.
BUCKET_ENTRIES = 500_000
_SALTS_PER_BUCKET = 250
_ENTRY_DTYPE = np.dtype(
    [("token", "i8"), ("key", "i8"), ("size", "i4"), ("reach", "i4")]
)
_LINKS_SCHEMA = "circle BIGINT, id BIGINT, key BIGINT, links BIGINT, root_id BIGINT, root_key BIGINT"
_PIVOT_BLOCK = -1


class SimilarityConfig(NamedTuple):
    """Criteria for linking two texts. The last two settings only affect task size."""

    words: int = SHINGLE_WORDS
    percent: int = MIN_SIMILARITY_PERCENT
    block_tokens: int = BLOCK_TOKENS
    bucket_entries: int = BUCKET_ENTRIES


def link_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id``, the minimum id in the row's component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields
    a single shingle. Null or blank texts have no shingles and no links. Texts are never truncated;
    shingles are compared by 64-bit hash. Each row is a separate document, so duplicate rows link to
    each other. Null ids sort last and become the component id only if the component has no other
    id. Empty input returns an empty result.
    """
    rows, restore = with_working_columns(docs, **_text_columns(id_column, text_column))
    clusters = _cluster_texts(rows, similarity, _find_all_links).select(
        "digest", "links", "component"
    )

    @F.arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        sizes = [
            build_shingle_sets(texts[chunk], similarity.words)[1]
            for chunk in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(sizes))

    return restore(
        lookup_join(
            rows.withColumn("size", count_shingles("text")),
            clusters,
            ["digest"],
            "left",
        ),
        n_shingles=F.col("size"),
        n_links=F.zeroifnull("links"),
        component_id=F.nullif(F.coalesce("component.id", "id"), F.lit(MAX_ID)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with the minimum id, per component of :func:`link_near_duplicates`.

    Rows without words have no links, so all are kept. Links are not counted, so runtime is linear
    in the size of a large cluster of mutual near duplicates.
    """
    rows, restore = with_working_columns(docs, **_text_columns(id_column, text_column))
    clusters = _cluster_texts(rows, similarity, _find_spanning_links)
    representatives = clusters.where(
        F.col("component") == F.struct("id", "key")
    ).select("id", "key")
    deduplicated = _drop_exact_duplicates(rows).join(
        representatives, ["id", "key"], "semi"
    )
    return restore(deduplicated).union(restore(rows.where(~F.col("has_words"))))


def _text_columns(id_column: str, text_column: str) -> dict[str, Column]:
    text = null_to_empty(text_column)
    return {
        "id": null_to_max_id(id_column),
        "text": text,
        "key": F.xxhash64(text),
        "digest": F.unhex(F.sha2(text, 256)),
        "has_words": text.rlike(r"[^\x20\x09-\x0D]"),
    }


def _drop_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate by id and text hash. A join on those keys reuses the shuffle and has no skew."""
    return rows.dropDuplicates(["id", "key"])


def _cluster_texts(
    rows: DataFrame,
    similarity: SimilarityConfig,
    find_links: Callable[[DataFrame, Broadcast, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Return each distinct text's node, ``component`` and per-row ``links`` from ``find_links``."""
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    distribute_package(rows.sparkSession)
    texts = rows.where("has_words").select("id", "key", "digest", "text")
    nodes = materialize(
        texts.groupBy("digest", "key").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    order = _broadcast_token_order(texts, similarity)
    assignments = _assign_candidate_groups(
        _build_prefix_entries(texts, order, similarity), similarity
    )
    assignments = nodes.drop("digest").join(assignments, "key")
    assigned_texts = _drop_exact_duplicates(texts.drop("digest")).join(
        assignments, ["id", "key"]
    )
    matches = find_links(assigned_texts, order, similarity)

    node = F.struct("id", "key")
    root = F.struct(F.col("root_id").alias("id"), F.col("root_key").alias("key"))
    components = connected_components(
        matches.select(node.alias("src"), root.alias("dst"))
    )
    link_counts = matches.groupBy("id", "key").agg(F.sum("links").alias("links"))
    return (
        nodes.join(link_counts, ["id", "key"], "left")
        .join(components.select("node.*", "component"), ["id", "key"], "left")
        .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        .withColumn("component", F.coalesce("component", node))
    )


class _TokenOrder(NamedTuple):
    """Frequency rank of each hash cell, and salts per posting list (``lanes``) indexed by rank."""

    ranks: np.ndarray
    lanes: np.ndarray
    buckets: int


def _broadcast_token_order(texts: DataFrame, similarity: SimilarityConfig) -> Broadcast:
    def count_tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_text_slices(batch["text"]):
            tokens, _ = build_shingle_sets(batch["text"][chunk], similarity.words)
            yield np.bincount(cells(tokens), minlength=1 << CELL_BITS)

    counts = sum_over_batches(texts.select("text"), count_tokens, (1 << CELL_BITS,))
    by_count = np.argsort(counts, kind="stable")
    # Rare tokens spread about evenly across cells; counts above that come from frequent tokens.
    excess = counts[by_count] - np.median(counts)
    salt_counts = np.ceil(excess * _SALTS_PER_BUCKET / similarity.bucket_entries).clip(
        min=1
    )
    num_entries = JaccardThreshold(similarity.percent).prefix(int(counts.sum()))
    num_buckets = max(
        math.ceil(num_entries / similarity.bucket_entries),
        get_shuffle_partitions(texts),
    )
    order = _TokenOrder(
        np.argsort(by_count).astype(np.int32), salt_counts.astype(np.int32), num_buckets
    )
    return texts.sparkSession.sparkContext.broadcast(order)


def _build_prefix_entries(
    texts: DataFrame, order: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Return each prefix ``token`` that could be the first one set ``key`` shares with a match."""
    threshold = JaccardThreshold(similarity.percent)

    def extract_prefixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, sizes = build_shingle_sets(
            batch["text"], similarity.words, order.value.ranks
        )
        lengths = threshold.prefix(sizes)
        row = lengths_to_segment_ids(lengths)
        position = concat_ranges(0, lengths)
        tokens = tokens[lengths_to_offsets(sizes)[row] + position]
        entries = np.empty(len(row), _ENTRY_DTYPE)
        entries["token"], entries["key"] = (
            tokens.view(np.int64),
            batch["key"].to_numpy()[row],
        )
        entries["size"], entries["reach"] = sizes[row], threshold.reach(
            sizes[row], position
        )
        salt = batch["salt"].to_numpy()[row] % order.value.lanes[cells(tokens)]
        return entries, (entries["token"] + salt) % order.value.buckets

    def pack_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                extract_prefixes(batch[chunk])
                for chunk in iter_text_slices(batch["text"])
            ]
            yield pack_records(*map(np.concatenate, zip(*parts, strict=True)))

    def prune_bucket(packed: pa.Table) -> pa.Table:
        entries = _prune_unmatched_entries(
            unpack_records(packed, _ENTRY_DTYPE), order.value.lanes
        )
        return pa.table({name: entries[name] for name in ("token", "key", "size")})

    salted = texts.select("key", "text", F.xxhash64("id", "key").alias("salt"))
    buckets = salted.mapInArrow(pack_prefixes, PACKED_SCHEMA).groupBy("bucket")
    return settle(
        buckets.applyInArrow(prune_bucket, "token BIGINT, key BIGINT, size INT")
    )


def _prune_unmatched_entries(
    entries: np.ndarray, salt_counts: np.ndarray
) -> np.ndarray:
    """Drop entries with no match under the size and position filters. Salted lists are exempt."""
    entries = entries.take(np.argsort(entries["token"]))
    is_first = changes(entries["token"])
    is_salted = salt_counts[cells(entries["token"].view(np.uint64))] > 1
    entries = entries.compress(is_salted | ~(is_first & np.roll(is_first, -1)))
    entries = entries.take(
        np.lexsort((entries["key"], entries["size"], entries["token"]))
    )
    entries = entries.compress(changes(entries["token"], entries["key"]))

    size = entries["size"]
    size_limit = entries["reach"]
    is_first = changes(entries["token"])
    is_last = np.roll(is_first, -1)
    min_size = size[is_first][np.cumsum(is_first) - 1]
    max_limit_before = np.roll(segmented_running_max(size_limit, is_first), 1)
    max_limit_after = np.roll(
        segmented_running_max(size_limit[::-1], is_last[::-1])[::-1], -1
    )
    has_smaller = ~is_first & (max_limit_before >= size) & (size_limit >= min_size)
    has_larger = (
        ~is_last & (max_limit_after >= size) & (size_limit >= np.roll(size, -1))
    )
    is_salted = salt_counts[cells(entries["token"].view(np.uint64))] > 1
    return entries.compress(is_salted | has_smaller | has_larger)


def _assign_candidate_groups(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``key`` with its ``size`` and sorted groups (``circles``) with block counts.

    A pair is compared only in the first group that contains both texts. A group is therefore
    dropped if all its members have the same first group and it is a different one.
    """
    token_groups = entries.groupBy("token").agg(F.min("key").alias("circle"))
    members = materialize(
        lookup_join(entries, token_groups, ["token"])
        .groupBy("key")
        .agg(F.collect_set("circle").alias("circles"), F.max("size").alias("size"))
        .select(
            "key",
            "size",
            F.array_min("circles").alias("first"),
            F.explode("circles").alias("circle"),
        )
    )
    has_pairs = (F.min("first") != F.max("first")) | (F.min("first") == F.col("circle"))
    groups = members.groupBy("circle").agg(
        _block_count(F.col("size"), similarity).alias("blocks"),
        (has_pairs & (F.count("*") > 1)).alias("has_pairs"),
    )
    sorted_groups = F.sort_array(F.collect_list(F.struct("circle", "blocks")))
    return (
        lookup_join(members, groups.where("has_pairs"), ["circle"])
        .groupBy("key")
        .agg(F.max("size").alias("size"), sorted_groups.alias("circles"))
    )


def _block_count(size: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate for the number of blocks needed by sets with a non-null ``size``."""
    return F.least(
        F.ceil(F.sum(size + _SET_OVERHEAD) / similarity.block_tokens), F.count(size)
    )


def _block_indices(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0), num_blocks - 1)


def _places(seated: DataFrame) -> DataFrame:
    """Explode to one row per node and group, with ``blocks`` and the node's ``earlier`` groups."""
    exploded = seated.select("*", F.posexplode("circles").alias("place", "seat"))
    earlier_groups = F.slice("circles.circle", 1, F.col("place")).alias("earlier")
    return exploded.select(*seated.drop("circles").columns, "seat.*", earlier_groups)


def _with_texts(memberships: DataFrame, seated: DataFrame) -> DataFrame:
    return seated.select("id", "key", "copies", "text").join(memberships, ["id", "key"])


def _find_all_links(
    seated: DataFrame, order: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Count every link exactly once.

    Jaccard distance satisfies the triangle inequality, so all texts within half the maximum
    distance of a pivot (a *core*) link to each other. Those links are counted without comparisons.
    """
    seated = settle(seated)
    memberships = _places(seated.select("id", "key", "size", "circles"))
    core_similarity = similarity._replace(
        percent=math.ceil((100 + similarity.percent) / 2)
    )
    pivot_matches = _join_tiles(
        _with_texts(_plan_pivot_comparisons(memberships), seated),
        order,
        core_similarity,
    )
    cores = materialize(
        pivot_matches.groupBy("id", "key").agg(F.min("circle").alias("core"))
    )
    remaining = _plan_unmatched_comparisons(_mark_cores(memberships, cores), similarity)
    tile_links = _join_tiles(_with_texts(remaining, seated), order, similarity)
    return tile_links.union(_count_core_links(_with_texts(cores, seated)))


def _mark_cores(memberships: DataFrame, cores: DataFrame) -> DataFrame:
    """Flag each group's largest core as ``is_hosted`` and mark same-core pairs as compared."""
    memberships = memberships.join(cores, ["id", "key"], "left")
    core_sizes = memberships.where("core IS NOT NULL").groupBy("circle", "core").count()
    largest_cores = core_sizes.groupBy("circle").agg(
        F.max(F.struct("count", "core"))["core"].alias("largest")
    )
    return (
        lookup_join(memberships, largest_cores, ["circle"], "left")
        .withColumn(
            "is_hosted", F.coalesce(F.col("core") == F.col("largest"), F.lit(False))
        )
        .withColumn(
            "earlier", F.array_compact(F.array_union("earlier", F.array("core")))
        )
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    """Count each member's links within its ``core``, in the column order of :func:`_join_tiles`."""
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min(F.struct("id", "key")).alias("root")
    )
    link_count = F.col("total") - F.col("copies")
    return lookup_join(members, cores, ["core"]).select(
        "core", "id", "key", link_count, "root.*"
    )


def _find_spanning_links(
    seated: DataFrame, order: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Find a subset of links that yields the same components as :func:`_find_all_links`.

    Members that match the pivot are already connected through it, so only pairs with at least one
    unmatched member still need comparing.
    """
    seated = settle(seated)
    memberships = _places(seated.select("id", "key", "size", "circles"))
    pivot_matches = _join_tiles(
        _with_texts(_plan_pivot_comparisons(memberships), seated), order, similarity
    )
    join_keys = ["id", "key", "circle"]
    flagged = with_membership_flag(
        memberships, pivot_matches.select(*join_keys).distinct(), join_keys, "is_hosted"
    )
    remaining = _plan_unmatched_comparisons(flagged, similarity)
    return pivot_matches.union(
        _join_tiles(_with_texts(remaining, seated), order, similarity)
    )


def _plan_pivot_comparisons(memberships: DataFrame) -> DataFrame:
    """Assign each split group's pivot to its own block, paired with every other block."""
    is_pivot = F.col("key") == F.col("circle")
    pivot_block = F.lit(_PIVOT_BLOCK)
    block = F.when(is_pivot, pivot_block).otherwise(F.pmod("key", "blocks"))
    other_blocks = F.when(is_pivot, _block_indices(F.col("blocks"))).otherwise(
        F.array(pivot_block)
    )
    no_groups = F.array().cast("array<bigint>")
    split_groups = memberships.where("blocks > 1")
    return split_groups.withColumns(
        {"block": block, "others": other_blocks, "earlier": no_groups}
    )


def _plan_unmatched_comparisons(
    memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Put unmatched nodes in the first blocks, and plan only block pairs that include one."""
    is_matched = F.col("is_hosted")
    unmatched_blocks = F.col("strays")
    matched_blocks = F.col("hosted")
    groups = memberships.groupBy("circle").agg(
        _block_count(F.when(~is_matched, F.col("size")), similarity).alias("strays"),
        _block_count(F.when(is_matched, F.col("size")), similarity).alias("hosted"),
    )
    block = F.when(
        is_matched, unmatched_blocks + F.pmod("key", matched_blocks)
    ).otherwise(F.pmod("key", unmatched_blocks))
    other_blocks = _block_indices(
        F.when(is_matched, unmatched_blocks).otherwise(
            unmatched_blocks + matched_blocks
        )
    )
    remaining = lookup_join(memberships, groups.where("strays > 0"), ["circle"])
    return remaining.withColumns({"block": block, "others": other_blocks})


def _join_tiles(
    dealt: DataFrame, order: Broadcast, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked node's ``links`` count and minimum reachable node, per tile.

    Each row of ``dealt`` assigns a node to one ``block`` of a candidate group and lists the blocks
    to compare it with in ``others``.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("id", "ascending"), ("key", "ascending")])
        tile = tile.filter(changes(tile["id"].to_numpy(), tile["key"].to_numpy()))
        texts = tile["text"].combine_chunks()
        earlier = tile["earlier"].combine_chunks()
        shingle_sets = TokenSets(
            *build_shingle_sets(texts, similarity.words, order.value.ranks)
        )
        earlier_groups = TokenSets(
            earlier.flatten().to_numpy(), earlier.value_lengths().to_numpy()
        )
        block, other_block, copies = (
            tile[name].to_numpy() for name in ("block", "other", "copies")
        )

        def get_candidate_mask(member: int) -> np.ndarray:
            return (block == other_block[member]) & (
                earlier_groups.holding(earlier_groups[member]) == 0
            )

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for member, matches in find_similar_sets(
            shingle_sets, JaccardThreshold(similarity.percent), get_candidate_mask
        ):
            link_counts[member] += copies[matches].sum()
            link_counts[matches] += copies[member]
            is_merged = np.zeros(len(tile), bool)
            is_merged[roots[np.append(matches, member)]] = True
            roots[is_merged[roots]] = is_merged.argmax()
        nodes = tile.select(["id", "key"])
        columns = [
            tile["circle"],
            *nodes.columns,
            link_counts,
            *nodes.take(roots).columns,
        ]
        names = ["circle", "id", "key", "links", "root_id", "root_key"]
        return pa.table(columns, names).filter(link_counts > 0)

    tiles = dealt.select(
        *("id", "key", "copies", "text", "circle", "earlier", "block"),
        F.explode("others").alias("other"),
    ).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return settle(
        tiles.groupBy("circle", "low", "high").applyInArrow(join_tile, _LINKS_SCHEMA)
    )
