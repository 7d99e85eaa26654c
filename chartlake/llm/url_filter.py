"""URL filtering with allow/block rules and trust propagation over the host link graph, using only Spark SQL.

Trust is personalised PageRank from trusted hosts (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004):
good hosts link to good hosts. Distrust propagates backwards from blocked hosts (Krishnan and Raj, "Web Spam
Detection with Anti-Trust Rank", 2006): hosts that link to spam are suspect. A URL that matches no rule is classified
by its host's ratio `distrust / (trust + distrust)`. A larger link farm dilutes both scores, but not this ratio.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
)

from chartlake.llm.corpus import ascii_lower
from chartlake.operators.frames import lookup_join, sum_or_zero, union_all
from chartlake.session import as_scratch_table, map_parallel
from chartlake.sources.catalog import bucketed_scratch_table

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host of an absolute link. Comments and scripts match with an empty group so their contents are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)

# Sum scores as decimals so that summation order cannot change a verdict.
_SCORE_TYPE = "decimal(28, 14)"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the blocking threshold. Each seed starts with a score of 1.

    Attributes:
        damping: fraction of a host's score that it propagates, split evenly among its links.
        tolerance: iteration stops once the residual score, summed over all hosts, is below this value.
        threshold: a host is blocked if `distrust / (trust + distrust)` exceeds this value.
        links_per_task: approximate maximum links per task in each iteration. Hosts with more links are split.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.5
    links_per_task: int = 2**22


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Assign an `allow` or `block` verdict to each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`. A row of `rules`
    (`host`, `path`, `verdict`) matches URLs on its host and all subdomains by path prefix. The longest match
    wins, and ties go to `block`. Seeds are hosts where the rules allow, or block, most pages; a host
    with one of `blocked_words` in its name is a blocked seed. Edges are the hyperlinks between hosts, plus one
    from each subdomain to its parent so that a site's distrust propagates to its subdomains.

    A null URL or one without `://` has an empty host and path, and is allowed. Null HTML has no links.
    Duplicate rows are all classified, and duplicate links count once. Other columns are ignored, and empty
    input returns no rows. HTML is scanned in full regardless of length. A host exactly at the threshold, or one
    that receives no score, is allowed.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path"), "html"
    )
    urls, edges = map_parallel(
        pages.sparkSession,
        as_scratch_table,
        [_match_rules(pages.drop("html"), rules), build_host_edges(pages)],
    )
    scores = propagate_trust(
        edges, _select_seed_hosts(urls, edges, blocked_words), config
    )
    scored_urls = lookup_join(urls, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    trust = col("trust")
    distrust = col("distrust")
    score_verdict = when(
        distrust > config.threshold * (trust + distrust), "block"
    ).otherwise("allow")
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", score_verdict).alias("verdict"),
        "trust",
        "distrust",
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return distinct edges from each page's `host` to a `target`: the hosts its `html` links to, and its parent."""
    linked_hosts = regexp_extract_all(coalesce("html", lit("")), lit(_LINK_PATTERN), 1)
    parent_domain = regexp_extract("host", r"\A[^.]+\.(.+\.[^.0-9][^.]*)\z", 1)
    edges = pages.select(
        "host",
        explode_outer(array_union(linked_hosts, array(parent_domain))).alias("target"),
    )
    edges = edges.withColumn("target", ascii_lower("target"))
    return edges.filter("host != '' AND target != '' AND target != host").distinct()


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate `trust` and `distrust` to each `host` from `seeds` (`host`, `trusted`) over `edges` (`host`, `target`).

    PageRank is computed as a power series, for both directions at once. Each iteration joins only the previous
    deltas to the bucketed edges, which are not shuffled, and pre-aggregates the scores before the shuffle. The total
    delta is at most `damping` times the previous one, so the last total bounds the error for every host.
    """
    if not (0 <= config.damping < 1 and config.tolerance > 0):
        raise ValueError(
            "Scores settle only with a damping below 1 and a positive tolerance."
        )
    hosts, adjacency = _build_sliced_adjacency(edges, config.links_per_task // 8)
    seed_hosts = lookup_join(
        seeds.select("trusted", "host"), hosts, ["trusted", "host"], "left"
    )
    delta = seed_hosts.select(
        "trusted", "host", "slices", lit(1).cast(_SCORE_TYPE).alias("score")
    )
    deltas = []
    contribution = (col("score") * config.damping / col("degree")).cast(_SCORE_TYPE)
    join_keys = ["trusted", "host", "slice"]
    n_buckets = max(ceil(2 * edges.count() / config.links_per_task), 1)
    with bucketed_scratch_table(adjacency, join_keys, n_buckets) as adjacency:
        while True:
            metrics = Observation()
            deltas.append(
                as_scratch_table(
                    delta.observe(
                        metrics, sum_or_zero("score").cast("double").alias("score")
                    )
                )
            )
            if (
                metrics.get["score"] * config.damping / (1 - config.damping)
                < config.tolerance
            ):
                break
            messages = deltas[-1].selectExpr(
                "trusted", "host", "score", "explode(sequence(0, slices - 1)) AS slice"
            )
            received = adjacency.join(messages, join_keys).groupBy(
                "trusted", col("receiver").alias("host"), "slices"
            )
            delta = received.agg(F.sum(contribution).cast(_SCORE_TYPE).alias("score"))
    return (
        union_all(deltas)
        .groupBy("host")
        .agg(
            sum_or_zero(when(col("trusted"), col("score")))
            .cast("double")
            .alias("trust"),
            sum_or_zero(when(~col("trusted"), col("score")))
            .cast("double")
            .alias("distrust"),
        )
    )


def _build_sliced_adjacency(
    edges: DataFrame, links_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hosts with their number of `slices`, and their edges salted by slice, for both directions.

    Each edge also carries its receiver's `slices`, so an iteration needs no second join to salt the new deltas.
    """
    links = edges.selectExpr(
        "stack(2, true, host, target, false, target, host) AS (trusted, host, receiver)"
    )
    hosts = links.groupBy("trusted", "host").agg(count("*").alias("degree"))
    hosts = as_scratch_table(
        hosts.withColumn(
            "slices", F.ceil(col("degree") / max(links_per_slice, 1)).cast("int")
        )
    )
    salted = lookup_join(links, hosts, ["trusted", "host"]).withColumn(
        "slice", pmod(F.hash("receiver"), "slices")
    )
    receivers = hosts.selectExpr("trusted", "host AS receiver", "slices")
    return hosts, lookup_join(
        salted.drop("slices"), receivers, ["trusted", "receiver"], "left"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `verdict`. Each host joins only to the rules for its domain suffixes."""
    rules = rules.filter("verdict IN ('allow', 'block') AND host != ''").select(
        ascii_lower("host").alias("domain"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.selectExpr(
        "domain",
        "struct(length(domain || path), verdict, domain || path AS name, path) AS rule",
    )
    domains = (
        urls.select("host")
        .distinct()
        .withColumn("domain", explode(_domain_suffixes(col("host"))))
    )
    rules_by_host = (
        lookup_join(domains, rules, ["domain"])
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
    best_rule = expr("array_max(filter(rules, rule -> startswith(path, rule.path)))")
    return lookup_join(urls, rules_by_host, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        best_rule["name"].alias("rule"),
        best_rule["verdict"].alias("verdict"),
    )


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the host and all its parent domains."""
    depths = sequence(lit(1), regexp_count(host, lit(r"\.")) + 1)
    return transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )


def _select_seed_hosts(
    urls: DataFrame, edges: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    host_occurrences = union_all(
        [urls.select("host", "path", "verdict"), edges.selectExpr("target AS host")]
    )
    hosts = host_occurrences.groupBy("host").agg(
        expr("2 * count_if(verdict = 'allow') > count(path) AS is_allowed"),
        expr("2 * count_if(verdict = 'block') > count(path) AS is_blocked"),
    )
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    hosts = hosts.withColumn("is_blocked", col("is_blocked") | has_blocked_word)
    return hosts.filter("is_allowed OR is_blocked").selectExpr(
        "host", "NOT is_blocked AS trusted"
    )
