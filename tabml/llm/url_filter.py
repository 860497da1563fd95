"""Judge URLs by rules for hosts and paths, and where no rule fits by how their characters follow each other.

Two variable-order Markov models are counted from the URLs that rules accept and reject.  A model predicts each
character from the ones before it, as many of them as were seen often enough.  The contexts that are kept form a
table of states: one lookup per character gives its log-likelihood difference and the next state.  A URL's mean
difference is compared with a limit that is chosen on URLs kept out of the counts.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.tables import discard, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Blank marks both ends of a URL, 0 stands for every digit and * for all that is not listed.
ALPHABET = " *0./-_?=&%" + LOWER
ORDER = 4
# A context is kept if it precedes at least this share of all characters, so there are at most
# 1 + ORDER / MIN_SHARE of them, however many URLs there are.
MIN_SHARE = 1 / 1000
SMOOTHING = 8.0
# One labelled URL in so many is kept out of the counts to choose the limit.
HELD_OUT = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""
    rest = after_scheme(url)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, url.substr(at + 3, F.length(url))), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (a host and the beginning of a path) that covers the host or a domain above it."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule = F.when(fits, text).otherwise(rule)
    return rule


def model_text(url: Column) -> Column:
    """What follows ``://`` in the alphabet of the model, with a blank at the end."""
    text = F.translate(after_scheme(url), UPPER + "123456789", LOWER + "0" * 9)
    return F.concat(F.regexp_replace(text, r"[^a-z0./\-_?=&%]", "*"), F.lit(" "))


@dataclass(frozen=True)
class UrlModel:
    """``following[s]`` and ``difference[s]`` hold, for state and character number together, the next state and
    the log-likelihood under accepted URLs less that under rejected ones."""

    following: list[int]
    difference: list[float]
    start: int

    def score(self, text: Column) -> Column:
        """Mean difference per character of ``model_text``; above 0 if it looks more like an accepted URL."""
        # Folded into constants once per query.
        following = F.split(F.lit(",".join(map(str, self.following))), ",").cast("array<int>")
        difference = F.split(F.lit(",".join(f"{d:.4f}" for d in self.difference)), ",").cast("array<double>")

        def step(seen: Column, character: Column) -> Column:
            at = seen["state"] * len(ALPHABET) + F.instr(F.lit(ALPHABET), character) - 1
            return F.struct(F.get(following, at).alias("state"), (seen["total"] + F.get(difference, at)).alias("total"))

        begin = F.struct(F.lit(self.start).alias("state"), F.lit(0.0).alias("total"))
        return F.aggregate(F.split(text, ""), begin, step, lambda seen: seen["total"]) / F.length(text)


def fit_model(labelled: DataFrame) -> UrlModel | None:
    """A model from rows of ``text`` (see ``model_text``) and ``accepted``; None unless both kinds occur.

    All rows are counted; only contexts above ``MIN_SHARE`` reach the driver.
    """
    padded = F.concat(F.lit(" " * ORDER), "text")
    windows = F.transform(F.sequence(F.lit(1), F.length("text")), lambda i: padded.substr(i, F.lit(ORDER + 1)))
    counts = [F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")]
    longest = stored(labelled.select("accepted", F.explode(windows).alias("window")).groupBy("window").agg(*counts), "url-windows")
    good, bad = longest.agg(F.sum("good"), F.sum("bad")).first()
    if not good or not bad:
        discard(longest)
        return None
    sizes = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("size")
    grams = longest.select("*", sizes).groupBy(
        F.expr(f"substring(window, {ORDER} + 1 - size, size)").alias("context"), F.substring("window", ORDER + 1, 1).alias("next")
    ).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    least = MIN_SHARE * (good + bad)
    contexts = (grams.groupBy("context").agg(F.sum(F.col("good") + F.col("bad")).alias("uses"),
                                             F.collect_list(F.struct("next", "good", "bad")).alias("followers"))
                .where(F.col("uses") >= least).select("context", "followers").collect())
    discard(longest)
    return build_model({row["context"]: {f["next"]: (f["good"], f["bad"]) for f in row["followers"]} for row in contexts})


def build_model(counts: dict[str, dict[str, tuple[int, int]]]) -> UrlModel:
    """The table of states from how often each character followed each context in accepted and rejected URLs."""
    states = {context: i for i, context in enumerate(sorted(counts, key=lambda c: (len(c), c)))}
    # Each context starts from the prediction of the one that is a character shorter.
    chance: dict[str, list[tuple[float, float]]] = defaultdict(lambda: [(1 / len(ALPHABET),) * 2] * len(ALPHABET))
    following, difference = [], []
    for context in states:
        shorter = chance[context[1:]] if context else chance[None]
        seen = counts[context]
        totals = [sum(pair[kind] for pair in seen.values()) + SMOOTHING for kind in (0, 1)]
        chance[context] = [tuple((seen.get(character, (0, 0))[kind] + SMOOTHING * shorter[i][kind]) / totals[kind] for kind in (0, 1))
                           for i, character in enumerate(ALPHABET)]
        for character, (good, bad) in zip(ALPHABET, chance[context], strict=True):
            history = context + character
            following.append(next(states[history[k:]] for k in range(len(history) + 1) if history[k:] in states))
            difference.append(log(good / bad))
    start = next(states[" " * k] for k in range(ORDER, -1, -1) if " " * k in states)
    return UrlModel(following, difference, start)


def best_limit(scores: DataFrame) -> float:
    """The score that splits rows of ``score`` and ``accepted`` with the smallest sum of both error rates.

    Scores are rounded to hundredths.  The limit lies halfway between two of them; of equally good ones the
    lowest counts.
    """
    rows = scores.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("score").collect()
    if not rows:
        return 0.0
    good, bad = (max(1, sum(row[kind] for row in rows)) for kind in ("good", "bad"))
    # Below the first limit lies nothing, so all rejected URLs would pass.
    errors = [1.0]
    for row in rows:
        errors.append(errors[-1] + row["good"] / good - row["bad"] / bad)
    edges = [rows[0]["score"] - 0.01, *(row["score"] for row in rows), rows[-1]["score"] + 0.01]
    cut = errors.index(min(errors))
    return (edges[cut] + edges[cut + 1]) / 2


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps texts like ``example.com/de/`` to ``allow`` or ``block``.  A rule covers its host and all
    subdomains, for paths that start with its own; the longest one decides.  Other URLs are blocked if their
    ``score``, the mean log-likelihood difference, is below the limit.

    NULL URLs and those without ``://`` have an empty host and path.  If rules accept or reject nothing, all
    other URLs are allowed and have no score.  Repeated rows count each time.  Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    labelled = ruled.where("rule IS NOT NULL").select(model_text(F.col("url")).alias("text"), (decided == "allow").alias("accepted"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    model = fit_model(labelled.where(~held_out))
    if model is None:
        scored, other = ruled.withColumn("score", F.lit(None).cast("double")), F.lit("allow")
    else:
        scored = ruled.withColumn("score", model.score(model_text(F.col("url"))))
        limit = best_limit(labelled.where(held_out).select(model.score(F.col("text")).alias("score"), "accepted"))
        other = F.when(F.col("score") < limit, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(decided, other).alias("verdict"), "score")
