"""Allow or block URLs by rule, falling back to link-based host reputation when no rule matches.

Trust propagates along links from trusted hosts (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backward from blocked hosts to the hosts that link to them (Krishnan and Raj, "Web Spam
Detection with Anti-Trust Rank", 2006). Both are personalised PageRank over the host graph.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.functions.rows import explode_records, alias_columns, union_by_name
from ordermill.functions.text import column_named
from ordermill.llm.columns import columns_by_name, nest_columns, unnest_columns
from ordermill.llm.web import extract_linked_hosts, url_host, url_path
from ordermill.operators.joins import Lookup
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import create_literal_table

ALLOW, BLOCK = "allow", "block"
# A host becomes a blocked seed if its name contains any of these as a whole word.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_RULE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("rule", "verdict")]
)
_SIGNALS = ("trust", "distrust")
_NODE_KEYS = ("signal", "host")


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rule table for ``classify_urls`` from a mapping such as ``{"example.com/ads/": BLOCK}``."""
    return create_literal_table(spark, verdicts.items(), _RULE_SCHEMA)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    distrust_limit: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page.

    ``rules`` can be any size and has the columns ``rule`` (lowercase host followed by a path) and ``verdict``.
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest matching
    rule takes precedence, and blocking rules win ties.

    URLs with no matching rule use the host's verdict. Hosts fully covered by a rule are trust or distrust seeds,
    and hosts whose name contains one of ``blocked_words`` are distrust seeds. Distrust seeds are blocked, as is any
    host whose distrust is at least ``distrust_limit`` and exceeds its trust. See ``propagate_trust`` for the scale.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Null or empty HTML has no
    links, and long HTML is not truncated. Duplicate rows are kept and get the same verdict. Rules with a null field
    are ignored. Empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    url = column_named(url_column)
    edges = materialize(build_host_edges(pages, url_column, html_column))
    crawled = pages.select(url_host(url).alias("host"), lit(1).alias("pages"))
    linked = edges.select(col("target").alias("host"), lit(0).alias("pages"))
    hosts = _with_rules(
        union_by_name(crawled, linked)
        .groupBy("host")
        .agg(F.sum("pages").alias("pages")),
        rules,
    )
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    seed = when(has_blocked_word, BLOCK).otherwise(
        _match_longest_rule(lit("/"))["verdict"]
    )
    hosts = materialize(hosts.withColumn("seed", seed))

    scores = propagate_trust(edges, hosts.select("host", "seed"), damping, tolerance)
    is_distrusted = (col("distrust") >= distrust_limit) & (
        col("distrust") > col("trust")
    )
    host_verdict = when((col("seed") == BLOCK) | is_distrusted, BLOCK).otherwise(ALLOW)
    scored_hosts = (
        hosts.join(scores, "host", "left")
        .fillna(0.0, list(_SIGNALS))
        .withColumn("host_verdict", host_verdict)
    )

    parsed_pages = nest_columns(pages, host=url_host(url), path=url_path(url))
    joined = Lookup(scored_hosts, ["host"], "pages").join_onto(parsed_pages)
    best_rule = _match_longest_rule(col("path"))
    verdict_columns = {
        "rule": best_rule["rule"],
        "verdict": coalesce(best_rule["verdict"], "host_verdict"),
    }
    return unnest_columns(
        joined,
        columns_by_name("host", "path") | verdict_columns | columns_by_name(*_SIGNALS),
    )


def build_host_edges(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the distinct ``(host, target)`` edges of the host link graph, excluding self-loops."""
    links = pages.select(
        url_host(column_named(url_column)).alias("host"),
        explode_outer(extract_linked_hosts(column_named(html_column))).alias("target"),
    )
    return links.filter((col("host") != "") & (col("host") != col("target"))).distinct()


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``seed`` (allow or block) and every ``host`` reachable from one.

    Each seed starts with unit mass. On each iteration, a host scales its incoming mass by ``damping`` and splits
    it evenly among its neighbours. A host's score is the total mass it receives: its personalised PageRank, scaled
    so that thresholds are independent of graph size. Iteration stops when the residual mass is at most
    ``tolerance`` times the initial mass.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    weighted_edges = materialize(_build_weighted_edges(edges))
    signal = when(col("seed") == ALLOW, "trust").when(col("seed") == BLOCK, "distrust")
    frontiers = [
        Lookup(
            seeds.select(
                signal.alias("signal"), "host", lit(1.0).alias("mass")
            ).dropna(),
            _NODE_KEYS,
        )
    ]
    max_iterations = math.ceil(math.log(tolerance, damping))
    while len(frontiers) <= max_iterations and not frontiers[-1].is_empty:
        incoming = (
            frontiers[-1]
            .join_onto(weighted_edges)
            .groupBy("signal", col("target").alias("host"))
        )
        frontiers.append(
            Lookup(
                incoming.agg(
                    F.sum(damping * col("mass") / col("degree")).alias("mass")
                ),
                _NODE_KEYS,
            )
        )
    mass_columns = {
        name: when(col("signal") == name, col("mass")).otherwise(0.0)
        for name in _SIGNALS
    }
    contributions = union_by_name(
        *(
            frontier.table.select("host", *alias_columns(mass_columns))
            for frontier in frontiers
        )
    )
    return contributions.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in _SIGNALS)
    )


def _build_weighted_edges(edges: DataFrame) -> DataFrame:
    """Return forward edges for trust and reversed edges for distrust, with the source's out-degree as ``degree``."""
    host, target = col("host"), col("target")
    forward_edge = {"signal": "trust", "host": host, "target": target}
    reverse_edge = {"signal": "distrust", "host": target, "target": host}
    all_edges = edges.select(explode_records([forward_edge, reverse_edge]))
    return Lookup(
        all_edges.groupBy(*_NODE_KEYS).agg(count("*").alias("degree")),
        _NODE_KEYS,
        "degree",
    ).join_onto(all_edges)


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rules`` column containing the rules for each host and its parent domains."""
    rule = col("rule")
    domain = substring_index(rule, "/", 1)
    path = substr(rule, length(domain) + 1)
    rule_struct = struct(
        length(rule).alias("length"), "verdict", rule, path.alias("path")
    )
    valid_rules = rules.select(rule, "verdict").dropna()
    rules_by_domain = Lookup(
        valid_rules.groupBy(domain.alias("domain")).agg(
            collect_set(rule_struct).alias("rules")
        ),
        ["domain"],
        most_labels=F.max(size(split("domain", r"\."))),
    )
    depths = range(1, (rules_by_domain.measures["most_labels"] or 1) + 1)
    domains = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    joined = rules_by_domain.join_onto(
        hosts.withColumn("domain", explode(domains)), "left"
    )
    return joined.groupBy(*hosts.columns).agg(
        flatten(collect_list("rules")).alias("rules")
    )


def _match_longest_rule(path: Column) -> Column:
    return array_max(F.filter("rules", lambda rule: path.startswith(rule["path"])))
