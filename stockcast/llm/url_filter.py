"""Allow or block URLs based on rules and host reputation in the link graph, using only Spark built-in functions.

Trust propagates forwards along links from trusted hosts, as in TrustRank (Gyöngyi et al., 2004). Distrust
propagates backwards from blocked hosts, as in Anti-TrustRank (Krishnan and Raj, 2006), so a host is penalised for
its outbound links but not for its inbound links.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import ascii_lower, nested_literal, null_to_empty
from stockcast.llm.frames import (
    CheckpointChain,
    salted_join,
    get_shuffle_partitions,
    stored_result,
    with_group_size,
)
from stockcast.session import cached
from stockcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Trust and distrust propagate in a single graph with one node per (verdict, host) pair.
NODE_KEY = ["verdict", "host"]
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lower-cased text between the first ``://`` and the path. Empty if there is no ``://``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(null_to_empty(url), HOST_AND_PATH, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct, or null. Ties go to the longer host, then to block rules."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = nested_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host links (``src``, ``dst``) from the anchor tags in ``pages`` (``url``, ``html``)."""
    linked_hosts = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))
    links = pages.select(
        extract_host("url").alias("src"), F.explode(linked_hosts).alias("dst")
    )
    return (
        links.withColumn("dst", ascii_lower("dst"))
        .filter("src != '' AND src != dst")
        .distinct()
    )


def _build_salted_edges(links: DataFrame, links_per_lane: int) -> DataFrame:
    """Build each node's edges to a ``next`` host, with its out-degree (``group_size``) and a salt (``lane``)."""
    forward_edge = F.struct(
        F.lit(ALLOW).alias("verdict"),
        F.col("src").alias("host"),
        F.col("dst").alias("next"),
    )
    reverse_edge = F.struct(
        F.lit(BLOCK).alias("verdict"),
        F.col("dst").alias("host"),
        F.col("src").alias("next"),
    )
    bidirectional_edges = materialize(
        links.dropna(subset=["src", "dst"]).select(
            F.inline(F.array(forward_edge, reverse_edge))
        )
    )
    edges = with_group_size(bidirectional_edges, NODE_KEY, ["next"])
    return edges.withColumn(
        "lane", F.pmod(F.xxhash64("next"), F.ceil(F.col("group_size") / links_per_lane))
    )


def _repartition_and_sort(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), *key).sortWithinPartitions(*key)


def _next_wave(
    nodes: DataFrame, node_salts: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Propagate each node's ``mass`` one hop. Incoming mass replaces a node's ``mass`` and adds to its ``total``."""
    contribution = damping * F.col("mass") / F.col("group_size")
    active_edges = (
        nodes.filter("mass > 0")
        .join(node_salts, NODE_KEY)
        .join(edges, [*NODE_KEY, "lane"])
    )
    messages = active_edges.select(
        "verdict",
        F.col("next").alias("host"),
        contribution.alias("mass"),
        contribution.alias("total"),
    )
    by_node = messages.unionByName(nodes.withColumn("mass", F.lit(0.0))).groupBy(
        NODE_KEY
    )
    return by_node.agg(F.sum("mass").alias("mass"), F.sum("total").alias("total"))


def _sum_mass_by_verdict(nodes: DataFrame) -> dict[str, float]:
    return dict(nodes.groupBy("verdict").sum("mass").collect())


@stored_result
def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_lane: int = 10_000,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds`` (``host``, ``verdict``).

    Both scores are personalised PageRank over ``links``, scaled so that each seed starts at 1 regardless of the
    number of seeds. Each iteration propagates only the mass received in the previous one, until the residual is
    at most ``tolerance`` times the seed mass. To limit skew, the edges of high-degree nodes are salted into buckets
    of about ``links_per_lane``. Only the latest checkpoint is kept, so scratch space does not grow with iterations.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    seed_nodes = (
        seeds.select(NODE_KEY)
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .dropna()
        .distinct()
    )
    scores = CheckpointChain(
        materialize(seed_nodes.withColumns({"mass": F.lit(1.0), "total": F.lit(1.0)}))
    )
    residual_mass = seed_mass = _sum_mass_by_verdict(scores.rows)

    # Partition the graph once so that iterations shuffle only scores. Lost blocks are rebuilt from the stored edges.
    stored_edges = materialize(_build_salted_edges(links, links_per_lane))
    with (
        cached(
            _repartition_and_sort(
                stored_edges.select(*NODE_KEY, "lane").distinct(), NODE_KEY
            )
        ) as node_salts,
        cached(_repartition_and_sort(stored_edges, [*NODE_KEY, "lane"])) as edges,
    ):
        while any(
            mass > tolerance * seed_mass[verdict]
            for verdict, mass in residual_mass.items()
        ):
            residual_mass = _sum_mass_by_verdict(
                scores.advance(
                    lambda nodes: _next_wave(nodes, node_salts, edges, damping)
                )
            )

    def sum_scores(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("total")).otherwise(0.0))

    return scores.rows.groupBy("host").agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )


def _seeds_from_rules(urls: DataFrame) -> DataFrame:
    """Return each host with the verdict that the rules assign to more than half of its URLs, or null if none."""

    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("rule.verdict") == verdict) > F.count("*")

    majority_verdict = F.when(has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return (
        urls.filter("host != ''").groupBy("host").agg(majority_verdict.alias("verdict"))
    )


def _count_host_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def match_listed_hosts(hosts: DataFrame, domain_list: DataFrame) -> DataFrame:
    """Return ``host`` and ``verdict`` for hosts in ``domain_list`` (``host``, ``verdict``), including subdomains.

    The longest entry takes precedence, and ties go to block entries. Entries are ASCII case-insensitive, and those
    with a null or unknown verdict are ignored. The list can be any size because it is joined on parent domains.
    """
    entries = domain_list.filter(F.col("verdict").isin(ALLOW, BLOCK)).filter(
        "host != ''"
    )
    entries = materialize(
        entries.groupBy(ascii_lower("host").alias("domain")).agg(
            F.max("verdict").alias("verdict")
        )
    )
    max_labels = entries.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    domain = F.call_function("substring_index", "host", F.lit("."), -F.col("depth"))
    parent_domains = (
        hosts.select("host")
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("domain", domain)
    )
    matches = salted_join(materialize(parent_domains), entries, ["domain"], ["host"])
    return matches.groupBy("host").agg(F.max_by("verdict", "depth").alias("verdict"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. A matching rule takes
    precedence. Otherwise a URL is blocked if its host's distrust exceeds its trust by more than ``threshold``.
    The seeds are the hosts with a majority rule verdict, plus those in ``seeds`` (``host``, ``verdict``) and their
    subdomains. Pass large allowlists or blocklists as ``seeds``, since every URL is checked against every rule.

    A null or schemeless URL has an empty host and path and is allowed. A null ``html`` has no links. Duplicate
    rows are each classified, and other columns are ignored.
    """
    url_parts = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    urls = materialize(
        url_parts.withColumn(
            "rule", match_longest_rule(F.col("host"), F.col("path"), rules)
        )
    )
    links = extract_host_links(pages)
    seed_hosts = _seeds_from_rules(urls)
    if seeds is not None:
        links = materialize(links)
        seed_hosts = seed_hosts.unionByName(
            match_listed_hosts(urls.select("host").union(links.select("dst")), seeds)
        )
    reputation = host_reputation(links, seed_hosts, damping, tolerance)
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        salted_join(urls, reputation, ["host"], ["page_id", "path"], "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumns(
            {
                "verdict": F.coalesce("rule.verdict", graph_verdict),
                "rule": F.concat("rule.host", "rule.path"),
            }
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )
