"""Filter pages with URL allow/block rules, propagating blocks to aliases of blocked URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.columns import null_to_empty, with_working_columns
from cartwake.llm.urls import (
    normalize_url,
    ascii_lower,
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_url,
)
from cartwake.operators.graph import connected_components
from cartwake.operators.joins import lookup_join
from cartwake.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"


def extract_alias_edges(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return an edge from ``url`` to ``target`` for each canonical link and meta refresh."""
    references = pages.select(
        null_to_empty(url_column).alias("url"),
        F.explode_outer(extract_alias_targets(null_to_empty(html_column))).alias(
            "reference"
        ),
    )
    target = resolve_url(F.col("url"), F.col("reference"))
    return references.where("reference IS NOT NULL").select(
        "url", target.alias("target")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, *, url_column: str = "url"
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns, and may be of any size. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest match
    takes precedence; ties prefer allow rules, then the longer host.

    ``aliases`` has edges from ``url`` to ``target``, such as crawler redirects combined with
    :func:`extract_alias_edges`. URLs in the same connected component, ignoring direction, are
    treated as one resource. If a rule blocks any of them, crawled or not, all are blocked and
    ``blocked_alias`` identifies that URL. Pages explicitly allowed by a rule are exempt. Pages are
    allowed by default.

    A null URL, or one without ``://``, has an empty host and path, and no rule or alias. A null
    rule path is treated as empty; rules and edges without a host are ignored. Duplicate rows are
    preserved, and empty input produces an empty result.
    """
    url = null_to_empty(url_column)
    parsed_pages, restore_columns = with_working_columns(
        pages,
        host=extract_host(url),
        path=extract_path(url),
        address=normalize_url(url),
    )
    edges = materialize(
        aliases.select(null_to_empty("url"), null_to_empty("target")).toDF(
            "url", "target"
        )
    )
    endpoint = F.col("end")
    endpoints = edges.select(F.explode(F.array("url", "target")).alias("end")).select(
        extract_host(endpoint).alias("host"),
        extract_path(endpoint).alias("path"),
        normalize_url(endpoint).alias("node"),
    )
    join_keys = ["host", "path"]
    rule_matches = materialize(
        _match_rules(
            parsed_pages.select(*join_keys).union(endpoints.select(*join_keys)), rules
        )
    )

    blocked_endpoints = lookup_join(
        endpoints, rule_matches.where(F.col("verdict") == BLOCK), join_keys, "semi"
    )
    blocked_aliases = _find_blocked_aliases(
        blocked_endpoints.select("node").distinct(), edges
    )
    joined = lookup_join(
        lookup_join(parsed_pages, rule_matches, join_keys, "left"),
        blocked_aliases,
        ["address"],
        "left",
    )
    alias_verdict = F.when(F.col("alias").isNull(), ALLOW).otherwise(BLOCK)
    return restore_columns(
        joined,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", alias_verdict),
        blocked_alias=F.when(F.col("rule").isNull(), F.col("alias")),
    )


def _find_blocked_aliases(blocked_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``address`` connected to a blocked node to the smallest such node, as ``alias``."""
    normalized_edges = edges.select(
        normalize_url(F.col("url")), normalize_url(F.col("target"))
    ).toDF("src", "dst")
    components = connected_components(normalized_edges)
    blocked_components = (
        components.join(blocked_nodes, "node")
        .groupBy("component")
        .agg(F.min("node").alias("alias"))
    )
    blocked_aliases = lookup_join(components, blocked_components, ["component"])
    return blocked_aliases.select(F.col("node").alias("address"), "alias")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and ``verdict`` for each matched ``host`` and ``path``.

    Each URL is expanded to its host and parent domains, then to one path prefix per distinct rule
    path length in that domain. Both joins are therefore equi-joins, and a domain with many rules
    costs no more than one with few.
    """
    label_count = F.size(F.split("domain", r"\."))
    rules, metrics = materialize_with_metrics(
        rules.select(
            ascii_lower(null_to_empty("host")).alias("domain"),
            null_to_empty("path").alias("prefix"),
            null_to_empty("verdict").alias("verdict"),
        )
        .where("domain != ''")
        .distinct(),
        labels=F.coalesce(F.max(label_count), F.lit(1)),
        unknown=F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))),
    )
    if metrics["unknown"] is not None:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {metrics['unknown']!r}")

    depths = F.sequence(F.lit(1), F.lit(metrics["labels"]))
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.transform("lengths", lambda length: F.substring("path", 1, length))
    domain_candidates = urls.withColumn("domain", F.explode(F.array_distinct(domains)))
    prefix_candidates = lookup_join(
        domain_candidates, prefix_lengths, ["domain"]
    ).select(
        "host", "path", "domain", F.explode(F.array_distinct(prefixes)).alias("prefix")
    )
    rule = F.concat("domain", "prefix")
    priority = (F.length(rule), F.col("verdict") == ALLOW, F.length("domain"))
    return (
        lookup_join(prefix_candidates, rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(*priority, rule.alias("rule"), "verdict")).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
