"""URL filtering based on allow/block rules and on host reputation in the link graph.

Trust is personalised PageRank from trusted hosts along links (Gyöngyi et al., "Combating web spam with
TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them
(Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).

Both scores are divided among the hosts they reach, so they shrink as a seed's degree grows. Two more scores
avoid this dilution: exposure is the damped mean exposure of a host's out-neighbours, starting from the blocked
seeds, and backing is the damped mean backing of its in-neighbours, starting from the trusted seeds. A host is
blocked when its exposure reaches a threshold and exceeds both its trust and its backing. A blocked seed stays
blocked unless its trust exceeds its distrust. A rule that matches a URL overrides that verdict.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.text import ascii_lower
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.totals import count_by
from patentloom.scratch import Snapshot, keeps_only_result, materialize

# Keywords that flag a host as gambling, pornography, pill sales, spam or advertising; matched as whole hostname tokens.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """Allow or block the URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and the blocking threshold.

    Every seed starts at 1. A host keeps ``1 - damping`` of its incoming score and propagates the rest, for up to
    ``steps`` hops. ``min_distrust`` is the minimum exposure for blocking. A host with a fraction s of its links
    to blocked seeds has an exposure of at least ``s * damping * (1 - damping)``, regardless of their in-degree.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.01


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``; '' if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract the distinct (``host``, ``target``) edges from the pages' anchor tags, excluding self-links."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all(html_column, F.lit(_LINKED_HOST), 1))
    )
    links = pages.select(
        url_host(F.col(url_column)).alias("host"), targets.alias("target")
    )
    return (
        links.withColumn("target", ascii_lower(F.col("target")))
        .filter("host NOT IN ('', target)")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return (``host``, ``trust``, ``distrust``), the two PageRank scores from ``host_scores``."""
    return host_scores(links, seeds, propagation).select("host", "trust", "distrust")


@keeps_only_result
def host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute (``host``, ``trust``, ``distrust``, ``backing``, ``exposure``, ``is_blocked_seed``).

    Returns one row per host in ``seeds`` (``host``, ``verdict``) or reachable from them. All scores propagate in
    the same joins, over one copy of the links per direction. Seeds are deduplicated.
    """
    directed = links.selectExpr(
        "stack(2, 'allow', host, target, 'block', target, host) AS (verdict, host, target)"
    )
    with_out_degree = skew_join(
        directed,
        count_by(directed, "host", "verdict", name="receivers"),
        ["host", "verdict"],
    )
    in_degrees = count_by(directed, "target", "verdict", name="senders")
    edges = materialize(skew_join(with_out_degree, in_degrees, ["target", "verdict"]))

    score_columns = ("arriving", "received", "mean_arriving", "mean_received", "seeded")
    initial = (
        seeds.select("host", "verdict")
        .dropna()
        .distinct()
        .withColumns(dict.fromkeys(score_columns, F.lit(1.0)))
    )
    active_count = F.count_if(F.col("arriving") > 0)
    state = Snapshot(initial, moving=active_count)
    for _ in range(propagation.steps):
        if not state.aggregates["moving"]:
            break
        rank_contribution = propagation.damping * F.col("arriving") / F.col("receivers")
        mean_contribution = (
            propagation.damping * F.col("mean_arriving") / F.col("senders")
        )
        messages = skew_join(
            edges, state.rows.filter("arriving > 0"), ["host", "verdict"]
        ).select(
            F.col("target").alias("host"),
            "verdict",
            rank_contribution.alias("arriving"),
            rank_contribution.alias("received"),
            mean_contribution.alias("mean_arriving"),
            mean_contribution.alias("mean_received"),
        )
        accumulated = state.rows.drop("arriving", "mean_arriving")
        totals = (
            union_all([messages, accumulated])
            .groupBy("host", "verdict")
            .sum(*score_columns)
        )
        state = state.replaced_by(totals.toDF(*initial.columns), moving=active_count)

    def score(verdict: str, column: str) -> Column:
        return (1 - propagation.damping) * F.sum(
            F.when(F.col("verdict") == verdict, F.col(column)).otherwise(0.0)
        )

    return state.rows.groupBy("host").agg(
        score("allow", "received").alias("trust"),
        score("block", "received").alias("distrust"),
        score("allow", "mean_received").alias("backing"),
        score("block", "mean_received").alias("exposure"),
        (score("block", "seeded") > 0).alias("is_blocked_seed"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    abuse_words: Sequence[str] = ABUSE_WORDS,
    propagation: PropagationSettings = PropagationSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return (``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``) for every row.

    The longest matching rule takes precedence, and block rules win ties. If none matches, host reputation decides.
    The seeds are the hosts fully covered by a rule, the hosts with one of ``abuse_words`` in their name, and
    ``seeds`` (``host``, ``verdict``). Use ``seeds`` for large allowlists and blocklists.

    A null URL or one without ``://`` has an empty host and path. It is allowed, as is any host unreachable from
    the seeds. Null HTML has no links. Duplicate rows are preserved, and empty input gives empty output.
    """
    url = F.col(url_column)
    urls = pages.select(
        F.col(id_column).alias("page_id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    links = materialize(extract_host_links(pages, url_column, html_column))

    hosts = (
        urls.select("host")
        .union(links.select("target"))
        .filter("host <> ''")
        .distinct()
    )
    is_abusive = F.col("host").rlike(
        rf"(^|[.-])({'|'.join(map(re.escape, abuse_words)) or '(?!)'})([.-]|$)"
    )
    derived_seeds = hosts.withColumn(
        "verdict",
        F.when(is_abusive, "block").otherwise(
            _match_rule(rules, F.col("host"), F.lit("/"))["verdict"]
        ),
    )
    all_seeds = (
        derived_seeds
        if seeds is None
        else derived_seeds.union(seeds.select(ascii_lower(F.col("host")), "verdict"))
    )

    rule = _match_rule(rules, F.col("host"), F.col("path"))
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    # Round so that floating-point summation order cannot break ties.
    exposure = F.round("exposure", 12)
    support = F.round(F.greatest("trust", "backing"), 12)
    is_distrusted = F.when(F.col("is_blocked_seed"), distrust >= trust).otherwise(
        exposure > support
    )
    reputation_verdict = F.when(
        (exposure >= propagation.min_distrust) & is_distrusted, "block"
    ).otherwise("allow")
    return skew_join(
        urls, host_scores(links, all_seeds, propagation), "host", "left"
    ).select(
        *urls.columns,
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _match_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return (``name``, ``verdict``) of the highest-precedence matching rule, or null if none matches."""

    def evaluate_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return F.coalesce(
        *map(evaluate_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
