"""Extract the main text of web pages by comparing each with its nearest neighbours by URL.

Pages with similar paths on the same host share a template. Lines that a page has in common with
these neighbours, in the same order, are removed as template lines. Diffing cannot detect
boilerplate that varies between pages, such as adverts and comments, so semantic markup is used as
well.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from itertools import islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartwake.llm.columns import int_div, sanitize_utf8, with_working_columns
from cartwake.llm.exchange import settle
from cartwake.llm.html_lines import Line, parse_lines
from cartwake.llm.urls import extract_host, extract_path
from cartwake.operators.joins import lookup_join
from cartwake.workspace import LoopState, distribute_package

NUM_NEIGHBOURS = 2
# Initial number of ranks to search on each side of a page. Expanded iteratively where needed.
SEARCH_RADIUS = 3
RADIUS_GROWTH_FACTOR = 32
PAGES_PER_GROUP = 64
# Minimum share of the remaining text that an article or main region must hold. Excludes teasers.
MIN_REGION_SHARE = 0.2
_ROW_BITS = 33
_BLOCKS_SCHEMA = (
    "ARRAY<STRUCT<number: INT, text: STRING, depth: INT, is_declared: BOOLEAN>>"
)
_KEY = ["host", "path", "digest"]
_CANDIDATES_SCHEMA = "ARRAY<STRUCT<distance: ARRAY<BIGINT>, shared: ARRAY<INT>>>"


class _Block(NamedTuple):
    """A line that passes the markup filters. ``is_declared`` marks prose inside an article."""

    number: int
    text: str
    depth: int
    is_declared: bool


def extract_main_text(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` (blocks separated by blank lines) and ``n_template_lines``.

    A template line is one in the longest common subsequence with each of the two nearest pages on
    the host, or with the only neighbour. Pages that match all of a page's content are treated as
    duplicates and skipped, however many there are. Adjacent duplicates of a neighbour count once.
    Paragraphs and headings inside article markup are kept even if shared, since articles quote one
    another. Link-heavy lines are dropped unless they are such paragraphs. Only hashes and candidate
    lines are shuffled; the HTML is not, unless the caller keeps that column.

    Null HTML yields empty text, malformed HTML is parsed on a best-effort basis, and pages are
    never truncated. A page with no host, or the only page on its host, is filtered by its markup
    alone. Pages with the same URL are ordered by a hash of their HTML, and duplicate rows get the
    same text. Empty input returns an empty result.
    """
    distribute_package(pages.sparkSession)
    url = sanitize_utf8(url_column)
    html = sanitize_utf8(html_column)
    df, restore = with_working_columns(
        pages,
        host=extract_host(url),
        path=extract_path(url),
        digest=F.xxhash64(html),
        html=html,
    )
    fingerprint = F.arrow_udf(
        _fingerprint_pages, "hashes ARRAY<BIGINT>, content ARRAY<INT>"
    )("html")
    fingerprints = df.where("host != ''").select(*_KEY, fingerprint.alias("outline"))
    state = LoopState()
    ranked = _rank_by_url(
        settle(fingerprints.select(*_KEY, "outline.*").distinct(), state), state
    )
    templates = settle(_find_template_lines(ranked), state)
    df = df.withColumn(
        "blocks", F.arrow_udf(_parse_page_blocks, _BLOCKS_SCHEMA)("html")
    )
    return restore(
        lookup_join(df, templates, _KEY, "left"),
        text=F.arrow_udf(_build_main_texts, "string")("blocks", "template"),
        n_template_lines=F.zeroifnull(F.array_size("template")),
    )


def _fingerprint_pages(pages: pa.Array) -> pa.Array:
    """Return each page's line hashes and the indices of its candidate content lines."""
    fingerprints = []
    for html in pages:
        lines = parse_lines(html.as_py())
        hashes = [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
        fingerprints.append(
            (
                hashes,
                [block.number for block in _select_content_blocks(_blocks(lines), ())],
            )
        )
    fields = [("hashes", pa.list_(pa.int64())), ("content", pa.list_(pa.int32()))]
    return pa.array(fingerprints, pa.struct(fields))


def _rank_by_url(fingerprints: DataFrame, state: LoopState) -> DataFrame:
    """Add a ``rank`` by host and path. Adjacent duplicates share a rank; ``leads`` marks the first.

    A global range-partitioned sort splits large hosts across partitions, which avoids skew.
    """
    content_hash = F.xxhash64(
        "host", F.transform("content", lambda index: F.col("hashes")[index])
    )
    ordered = fingerprints.orderBy(*_KEY).withColumn("gist", content_hash)
    numbered = settle(ordered.withColumn("row", F.monotonically_increasing_id()), state)
    numbered = numbered.withColumn("part", F.shiftright("row", _ROW_BITS))
    global_window = Window.orderBy("part")
    local_window = Window.partitionBy("part").orderBy("row")
    # `boundaries` and `offsets` have only one row per sort partition.
    boundaries = numbered.groupBy("part").agg(F.max_by("gist", "row").alias("last"))
    boundaries = boundaries.select(
        "part", F.lag("last").over(global_window).alias("previous")
    )
    is_first = ~F.col("gist").eqNullSafe(
        F.coalesce(F.lag("gist").over(local_window), "previous")
    )
    flagged = numbered.join(F.broadcast(boundaries), "part").withColumn(
        "leads", is_first
    )
    flagged = settle(
        flagged.withColumn("rank", F.count_if("leads").over(local_window)), state
    )
    offset = F.sum("count").over(global_window) - F.col("count")
    offsets = (
        flagged.groupBy("part")
        .agg(F.max("rank").alias("count"))
        .withColumn("before", offset)
    )
    # Batch duplicates separately so that a long run of them is spread across tasks.
    batch = F.when(F.col("leads"), -1).otherwise(int_div(F.col("row"), PAGES_PER_GROUP))
    rank = F.col("before") + F.col("rank")
    return flagged.join(F.broadcast(offsets), "part").select(
        *fingerprints.columns, "leads", rank.alias("rank"), batch.alias("batch")
    )


def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return the indices of each page's ``template`` lines.

    When pages with the same host and lines need to search beyond :data:`SEARCH_RADIUS`, only the
    first does so and the rest reuse its result. Otherwise every empty page would scan its whole site.
    """
    representatives = pages.where("leads")
    radius = SEARCH_RADIUS
    initial = settle(_search_neighbours(pages, representatives, radius))
    templates = initial.where("NOT is_open")
    pending = initial.where("is_open").select(*_KEY)
    deferred = pages.join(pending, _KEY).withColumn(
        "twin", F.xxhash64("host", "hashes", "content")
    )
    first_keys = deferred.groupBy("twin").agg(F.min(F.struct(*_KEY)).alias("first"))
    first_keys = first_keys.select("twin", "first.*")
    while not pending.isEmpty():
        radius *= RADIUS_GROWTH_FACTOR
        queries = pages.join(first_keys, _KEY, "left_semi").join(
            pending, _KEY, "left_semi"
        )
        expanded = settle(_search_neighbours(queries, representatives, radius))
        resolved = expanded.where("NOT is_open").join(first_keys, _KEY).drop(*_KEY)
        resolved = lookup_join(deferred, resolved, ["twin"]).select(*templates.columns)
        templates = templates.union(settle(resolved))
        pending = expanded.where("is_open").select(*_KEY)
    return templates.where(F.size("template") > 0).drop("is_open")


def _search_neighbours(
    queries: DataFrame, representatives: DataFrame, radius: int
) -> DataFrame:
    """Compute each query page's ``template`` from its nearest neighbours within ``radius``.

    ``is_open`` is true if a nearer neighbour may exist outside the radius.
    """
    rank, keys = F.col("rank"), ["group", "batch"]
    bounds = (
        int_div(bound, PAGES_PER_GROUP) for bound in (rank - radius, rank + radius)
    )
    query_groups = queries.withColumn("group", F.explode(F.sequence(*bounds))).where(
        "group >= 0"
    )
    candidates = representatives.select("host", "path", "hashes", "rank")
    candidates = candidates.withColumn("group", int_div(rank, PAGES_PER_GROUP))
    candidates = query_groups.select(*keys).distinct().join(candidates, "group")
    # Both sides derive from the same DataFrame, so prefix the columns to avoid ambiguity.
    candidates = candidates.toDF(*(f"their_{name}" for name in candidates.columns))

    def compare_pages(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [name.removeprefix("their_") for name in right.column_names]
        other_pages = right.rename_columns(names).to_pylist()
        matches = [
            _find_candidates(page, other_pages, radius) for page in left.to_pylist()
        ]
        fields = [("distance", pa.list_(pa.int64())), ("shared", pa.list_(pa.int32()))]
        return left.select(_KEY).append_column(
            "near", pa.array(matches, pa.list_(pa.struct(fields)))
        )

    compared = (
        query_groups.groupBy(*keys)
        .cogroup(candidates.groupBy(*(f"their_{key}" for key in keys)))
        .applyInArrow(
            compare_pages,
            f"host STRING, path STRING, digest BIGINT, near {_CANDIDATES_SCHEMA}",
        )
    )
    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list("near"))), 1, NUM_NEIGHBOURS
    )["shared"]
    # Ignore neighbours with no shared lines, since they use a different template.
    non_empty = F.filter("alignments", lambda shared: F.size(shared) > 0)
    template = F.aggregate(non_empty, F.get(non_empty, 0), F.array_intersect)
    is_unresolved = F.exists("alignments", F.isnull)
    aligned = compared.groupBy(*_KEY).agg(nearest.alias("alignments"))
    return aligned.select(
        *_KEY, template.alias("template"), is_unresolved.alias("is_open")
    )


def _find_candidates(page: dict, other_pages: list[dict], radius: int) -> list[tuple]:
    """Return the distance and shared line indices of the nearest non-duplicate pages.

    If the host may have pages beyond ``radius``, a ``(distance, None)`` sentinel gives a lower
    bound on their distance.
    """

    def distance_to(other: dict, extra_gap: int = 0) -> list[int]:
        gap = other["rank"] - page["rank"]
        return [
            -len(commonprefix([page["path"], other["path"]])),
            abs(gap) + extra_gap,
            int(gap > 0),
        ]

    neighbours = [
        other
        for other in other_pages
        if 0 < abs(other["rank"] - page["rank"]) <= radius
        and other["host"] == page["host"]
    ]
    candidates = []
    for other in sorted(neighbours, key=distance_to):
        shared = longest_common_subsequence(page["hashes"], other["hashes"])
        if not set(shared).issuperset(page["content"]):
            candidates.append((distance_to(other), shared))
        if page["content"] and abs(other["rank"] - page["rank"]) == radius:
            candidates.append((distance_to(other, 1), None))
        if sum(lines is not None for _, lines in candidates) == NUM_NEIGHBOURS:
            break
    return candidates


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (LCS) with ``right``."""
    common = set(left) & set(right)
    positions = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in positions], [
        value for value in right if value in common
    ]
    if left == right:
        return positions
    return [positions[i] for i in _hirschberg(np.array(left), np.array(right), 0)]


def _hirschberg(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Find LCS indices in linear space: halve ``left``, split ``right`` optimally, and recurse."""
    if len(left) == 1 or not len(right):
        return [offset] if left[0] in right else []
    mid = len(left) // 2
    forward = _lcs_prefix_lengths(left[:mid], right)
    split = np.argmax(
        forward + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    first_half = _hirschberg(left[:mid], right[:split], offset)
    return first_half + _hirschberg(left[mid:], right[split:], offset + mid)


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _blocks(lines: list[Line]) -> list[_Block]:
    blocks = []
    for index, line in enumerate(lines):
        is_article_prose = line.is_prose and line.depth == 2
        if not line.is_furniture and (is_article_prose or not line.is_links):
            blocks.append(_Block(index, line.text, line.depth, is_article_prose))
    return blocks


def _select_content_blocks(
    blocks: list[_Block], template: Collection[int]
) -> list[_Block]:
    """Return the blocks that make up the main text."""
    candidates = [
        block for block in blocks if block.is_declared or block.number not in template
    ]
    sizes: Counter[int] = Counter()
    for block in candidates:
        sizes[block.depth] += len(block.text)
    min_size = MIN_REGION_SHARE * sizes.total()
    min_depth = (
        2 if sizes[2] >= min_size else 1 if sizes[2] + sizes[1] >= min_size else 0
    )
    return [block for block in candidates if block.depth >= min_depth]


def _parse_page_blocks(pages: pa.Array) -> pa.Array:
    fields = zip(
        _Block._fields, (pa.int32(), pa.string(), pa.int32(), pa.bool_()), strict=True
    )
    blocks = [_blocks(parse_lines(html.as_py())) for html in pages]
    return pa.array(blocks, pa.list_(pa.struct(fields)))


def _build_main_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in pages.flatten().flatten()
    )
    blocks = map(_Block, *fields)

    def build_text(num_blocks: int, template: list[int] | None) -> str:
        content = _select_content_blocks(
            list(islice(blocks, num_blocks)), set(template or ())
        )
        return "\n\n".join(block.text for block in content)

    texts = map(build_text, pages.value_lengths().to_pylist(), templates.to_pylist())
    return pa.array(texts, pa.string(), size=len(pages))
