"""URL filtering by rules and, where no rule speaks, by trust that spreads over host links.

Rules allow or block a host with its subdomains, or a path on it. Hosts that rules allow pass trust
along their links; hosts that rules block pass distrust backwards, to those that link to them. Rules
also judge the url that a link names, so a blocked host needs no page of its own to count. A host takes the mean over its links, so a score says which share of them is good or bad, however many
other hosts link to the same places. Both are damped random walks that end where a rule speaks,
computed together over distinct host pairs with joins and sums. A host is blocked when its distrust
reaches a threshold and exceeds its trust.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rows import cut, look_up, numbered

DAMPING = 0.85
MAX_ROUNDS = 30
TOLERANCE = 1e-4
# Distrust that makes a host blocked; a host that rules block entirely has 1.
DISTRUST_THRESHOLD = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?(//[^/?#"'\s>]+[^?#"'\s>]*)"""


def url_host(url):
    """From after the first :// to the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url):
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def longest_rule(host, path, rules: dict[str, str]):
    """The longest rule (`host/path`) that fits, or null. `rules` is a short written list; each
    becomes part of the expression."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda text: (len(text), text)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust, from 0 to 1, of every host they reach.

    edges: one row per (source, target) with the shares `allowed` and `blocked` of its links that
    rules judge; the target's distrust speaks only for the others. seeds: (host, trust, distrust),
    the shares of a host that rules allow and block; links speak only for the rest of it.
    """
    def weighted(start: str, end: str) -> DataFrame:
        judged = F.coalesce(F.col("trust") + F.col("distrust"), F.lit(0.0))
        weights = (edges.groupBy(F.col(end).alias("host")).agg(F.count("*").alias("degree"))
                   .join(seeds, "host", "left")
                   .select(F.col("host").alias(end),
                           (DAMPING * (1 - judged) / F.col("degree")).alias("weight")))
        return edges.join(weights.filter("weight > 0"), end).select(
            F.col(start).alias("host"), F.col(end).alias("to"), "weight", "allowed", "blocked")

    forward = weighted("source", "target").select("host", "to", F.lit("trust").alias("kind"), "weight")
    backward = cut(weighted("target", "source"))
    flows = cut(forward.unionByName(backward.select(
        "host", "to", F.lit("distrust").alias("kind"),
        (F.col("weight") * (1 - F.col("allowed") - F.col("blocked"))).alias("weight"))
        .filter("weight > 0")))
    from_links = backward.filter("blocked > 0").groupBy(F.col("to").alias("host")).agg(
        F.sum(F.col("weight") * F.col("blocked")).alias("score"))
    own = cut(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
        .filter("score > 0")
        .unionByName(from_links.select("host", F.lit("distrust").alias("kind"), "score")))
    ranks = own
    for _ in range(MAX_ROUNDS):
        passed = flows.join(ranks, ["host", "kind"]).select(
            F.col("to").alias("host"), "kind", (F.col("weight") * F.col("score")).alias("score"))
        following = cut(passed.unionByName(own).groupBy("host", "kind")
                        .agg(F.sum("score").alias("score")))
        # Scores only grow towards their limit, so the sum tells how far they still are.
        change = (following.agg(F.sum("score")).first()[0] or 0) - (ranks.agg(F.sum("score")).first()[0] or 0)
        ranks = following
        if change <= TOLERANCE:
            break
    score = [F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
             for kind in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*score)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, host, path, rule (the longest that fits, else null), verdict
    (allow or block: the rule's, else that of the host), trust and distrust of the host.

    A url that is null or lacks :// has an empty host and path and is allowed, as is any host that
    neither rules nor links say anything about. Repeated pages count as written.
    """
    url = F.col(url_col)
    rows = numbered(pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"),
                                 url_path(url).alias("path")),
                    "page_id", "host", "path",
                    longest_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    blocked = [rule for rule, verdict in rules.items() if verdict == "block"]

    def shares(good: str, bad: str) -> list:
        """Of a group's urls, the shares that rules allow and block."""
        is_blocked = F.col("rule").isin(blocked)
        return [F.avg(F.when(F.col("rule").isNotNull() & fits, 1.0).otherwise(0.0)).alias(name)
                for name, fits in ((good, ~is_blocked), (bad, is_blocked))]

    hosts = cut(rows.groupBy("host").agg(*shares("trust", "distrust")))
    link = F.concat(F.lit("http:"), F.col("link"))
    # A link that names only a host leads to its root.
    link_path = F.when(url_path(link) == "", "/").otherwise(url_path(link))
    edges = (pages.select(url_host(url).alias("source"),
                          F.explode(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), F.lit(1)))
                          .alias("link"))
             .select("source", url_host(link).alias("target"), link_path.alias("path"))
             .filter("source != '' AND source != target")
             .select("source", "target", longest_rule(F.col("target"), F.col("path"), rules).alias("rule"))
             .groupBy("source", "target").agg(*shares("allowed", "blocked")))
    spread = propagate(cut(edges), hosts.filter("host != ''"))
    scored = hosts.select("host").join(spread, "host", "left").fillna(0.0, ["trust", "distrust"])
    own = F.when((F.col("distrust") >= DISTRUST_THRESHOLD) & (F.col("distrust") > F.col("trust")),
                 "block").otherwise("allow")
    return look_up(rows, scored, "host").select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNull(), own).when(F.col("rule").isin(blocked), "block")
        .otherwise("allow").alias("verdict"), "trust", "distrust")
