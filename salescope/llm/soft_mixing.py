"""Mixing documents so that domains reach target shares of the tokens, by soft membership.

A document may belong to several domains in part. A classifier learned from a labelled table gives
each document its domain probabilities. Then every document gets a rate, how often it should be seen
in training, such that the expected tokens of each domain match the targets. A document is seen once
and what is fitted is how often it is repeated, which can't be negative: projected-gradient least
squares over all documents at once, where each round needs one sum per domain. So scarce domains are
raised, and no document is dropped, however far the targets are from the natural shares.
"""

import json
import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rows import WHITE_SPACE, cut

BUCKETS = 1 << 13
# The classifier learns from at most this many labelled documents, those with the smallest hashes.
LABELLED_ROWS = 20_000
# Word evidence counts from this many standard errors on.
CLEAR_ERRORS = 3
# Shares count as reached within this distance.
TOLERANCE = 1e-3
# Targets count as out of reach when this many steps in a row bring the shares no nearer.
PATIENCE = 12


def _word_codes(text_col: str):
    """The hashed lower-case words of a text, in order."""
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), WHITE_SPACE)
    return F.transform(F.filter(words, lambda w: w != ""),
                       lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def learn_domains(documents: DataFrame, labels: DataFrame, domains: list[str],
                  id_col: str = "doc_id", text_col: str = "text",
                  domain_col: str = "domain") -> tuple[list[float], list[list[float]]]:
    """Log prior odds, and log odds of each word bucket, of every domain against the first one.
    A word counts once per document: how often one document repeats it says little.

    `labels` has the id and the domain of some documents; those with other domains are ignored, and
    an id labelled twice counts with its smallest label.
    """
    chosen = (labels.filter(F.col(domain_col).isin(domains)).groupBy(F.col(id_col).alias("_label_id"))
              .agg(F.min(domain_col).alias("_domain"))
              .orderBy(F.xxhash64("_label_id"), "_label_id").limit(LABELLED_ROWS))
    codes = (documents.select(F.col(id_col).alias("_label_id"), F.array_distinct(_word_codes(text_col)).alias("codes"))
             .join(F.broadcast(chosen), "_label_id")
             .select("_domain", F.explode_outer("codes").alias("code")))
    # At most one row per domain and bucket reaches the driver.
    counts = {(r["_domain"], r["code"]): r["n"] for r in
              codes.groupBy("_domain", "code").agg(F.count("*").alias("n")).collect()}
    rows = {r["_domain"]: r["n"] for r in
            chosen.groupBy("_domain").agg(F.count("*").alias("n")).collect()}

    def odds(domain: str, code: int) -> float:
        own, base = (counts.get((d, code), 0) + 0.5 for d in (domain, domains[0]))
        value = (math.log(own / (rows.get(domain, 0) + 1))
                 - math.log(base / (rows.get(domains[0], 0) + 1)))
        return value if abs(value) > CLEAR_ERRORS * math.sqrt(1 / own + 1 / base) else 0.0

    prior = [math.log((rows.get(d, 0) + 0.5) / (rows.get(domains[0], 0) + 0.5)) for d in domains]
    return prior, [[odds(d, code) for code in range(BUCKETS)] for d in domains]


def _literal(values, kind: str):
    """A constant array column; Spark evaluates it once."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def with_membership(documents: DataFrame, model, *columns, text_col: str = "text") -> DataFrame:
    """The given columns, `tokens` (words) and `membership` (a probability per domain)."""
    prior, odds = model
    coded = documents.select(*columns, _word_codes(text_col).alias("_codes")).withColumn(
        "_seen", F.array_distinct("_codes"))

    def summed(start: float, weights: list[float]):
        own = _literal(weights, "array<double>")
        return F.aggregate("_seen", F.lit(float(start)), lambda s, c: s + F.get(own, c))

    # The first domain's odds against itself are 0.
    sums = [summed(start, weights) for start, weights in zip(prior[1:], odds[1:])]
    scored = coded.select(*[c for c in coded.columns if c not in ("_codes", "_seen")],
                          F.size("_codes").cast("long").alias("tokens"),
                          F.array(F.lit(0.0), *sums).alias("_odds"))
    top = F.array_max("_odds")
    raised = scored.withColumn("_odds", F.transform("_odds", lambda x: F.exp(x - top)))
    whole = F.aggregate("_odds", F.lit(0.0), lambda s, x: s + x)
    return raised.select(*[c for c in raised.columns if c != "_odds"],
                         F.transform("_odds", lambda x: x / whole).alias("membership"))


def _rate(steps: list[list[float]]):
    """A document's rate after the given gradient steps: 1 and its repeats, which start from 0, are moved
    by its membership in each domain and never fall below 0."""
    if not steps:
        return F.lit(1.0)

    def moved(repeats, step):
        change = F.aggregate(F.zip_with("membership", step, lambda p, g: p * g), F.lit(0.0),
                             lambda s, x: s + x)
        return F.greatest(F.lit(0.0), repeats + change)

    return 1 + F.aggregate(_literal(steps, "array<array<double>>"), F.lit(0.0), moved)


def domain_tokens(members: DataFrame, rate, domains: int) -> tuple[np.ndarray, np.ndarray]:
    """The expected tokens of each domain when documents are seen as often as their rates say, and how
    strongly they answer to a step: the products of memberships, summed over the tokens of documents
    that are repeated at all. One pass, one row."""
    share = [F.get("membership", F.lit(k)) for k in range(domains)]
    rated = members.withColumn("rate", rate)
    repeated = F.when(F.col("rate") > 1, F.col("tokens")).otherwise(0)
    row = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * own) for own in share],
                    *[F.sum(repeated * one * other) for one in share for other in share]).first()
    sums = np.array([float(value or 0) for value in row])
    return sums[:domains], sums[domains:].reshape(domains, domains)


def fit_rates(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """The gradient steps that bring the domains of `members` (tokens, membership) to their targets,
    which sum to 1. Steps end when the shares are reached, or can't be brought nearer: then the nearest
    ones stay, and a warning names the distance. Domains with a target of 0 aren't raised."""
    goal = np.array(targets)
    wanted = np.maximum(goal, 1e-12)
    # At a rate of 2 for all, the same pass says how all documents answer.
    doubled, everyone = domain_tokens(members, F.lit(2.0), len(goal))
    reached, answer = doubled / 2, everyone
    steps, nearest, best, total, before = [], [], math.inf, 0.0, None
    while reached.sum():
        off = float(np.abs(reached / reached.sum() - goal).max())
        if off < 0.99 * best:
            best, nearest = off, list(steps)
        if off <= TOLERANCE or len(steps) >= len(nearest) + PATIENCE:
            break
        # As nothing is dropped, the whole must be so large that no domain exceeds its share of it. What
        # is repeated brings some tokens of that domain along, so the last two totals show how far to go.
        fullest = int(np.argmax(np.where(goal > 0, (reached - goal * total) / wanted, -np.inf)))
        needed = reached[fullest] / wanted[fullest]
        if before and before[0] == fullest and total > before[2]:
            slope = (reached[fullest] - before[1]) / (total - before[2])
            if 0 < slope < 0.98 * wanted[fullest]:
                needed = (reached[fullest] - slope * total) / (wanted[fullest] - slope)
        before = (fullest, reached[fullest], total) if steps else None
        total = max(total, min(needed, 8 * total) if total else needed)
        steps.append((np.linalg.pinv(answer) @ (goal * total - reached)).tolist())
        reached, answer = domain_tokens(members, _rate(steps), len(goal))
        answer = answer + 1e-3 * everyone
    if TOLERANCE < best < math.inf:
        logging.getLogger(__name__).warning("targets are out of reach: the nearest shares are off by up to %.3f", best)
    return nearest


def _plan(documents: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str, text_col: str,
          domain_col: str, *columns) -> tuple[DataFrame, object]:
    """Members of every document with the given columns, and their rate as an expression."""
    labelled = {row[0] for row in labels.filter(F.col(domain_col).isin(list(targets)))
                .select(domain_col).distinct().collect()}
    domains = [domain for domain in targets if domain in labelled] or list(targets)[:1]
    model = learn_domains(documents, labels, domains, id_col, text_col, domain_col)
    # Only numbers are kept for the fit.
    members = cut(with_membership(documents, model, text_col=text_col))
    whole = sum(targets[domain] for domain in domains) or 1.0
    steps = fit_rates(members, [targets[domain] / whole for domain in domains])
    draw = F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw")
    return with_membership(documents, model, draw, *columns, text_col=text_col), _rate(steps)


def _copies(rate):
    """The rate rounded up or down by the document's draw."""
    return F.floor(F.round(rate, 6) + F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)).cast("int")


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float],
                 id_col: str = "doc_id", text_col: str = "text",
                 domain_col: str = "domain") -> DataFrame:
    """One row per document: doc_id, tokens, membership (a probability for each domain of
    `targets` that is labelled at all, in that order; the others can't be told and are left out), rate
    (1 or more), and copies: the rate rounded up or down by a hash of id and text, so that the copies of
    many documents add up to their rates.

    Texts that are null or without words have the domains' prior membership and no tokens. Without
    labels all documents are equal and keep rate 1. Repeated rows get equal results. Targets that no
    rates can reach are approached as far as possible, with a warning.
    """
    members, rate = _plan(documents, labels, targets, id_col, text_col, domain_col, F.col(id_col).alias("doc_id"))
    return members.select("doc_id", "tokens", "membership", rate.alias("rate"), _copies(rate).alias("copies"))


def mix_documents(documents: DataFrame, labels: DataFrame, targets: dict[str, float],
                  id_col: str = "doc_id", text_col: str = "text",
                  domain_col: str = "domain") -> DataFrame:
    """Each document as often as its rate says, with all its columns, whatever their names. Rates follow
    from the text alone, so documents stay in the tasks that read them."""
    whole = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document")
    members, rate = _plan(documents, labels, targets, id_col, text_col, domain_col, whole)
    return (members.select("document", F.explode(F.array_repeat(F.lit(0), _copies(rate))).alias("copy"))
            .select("document.*"))
