"""URL parts and rules on odd cases, the table of states against plain counting, and accuracy on unseen URLs."""

from __future__ import annotations

import random
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from tabml.llm.url_filter import ALPHABET, MIN_SHARE, ORDER, SMOOTHING, fit_model, judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
SCHEMA = "page_id long, url string, host string, score string"


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://planet/x": ("planet", "/x", None),
        "http://net": ("net", "", None),
        "x://a.org/fr/://b": ("a.org", "/fr/://b", "org/fr/"),
        "http://a.org?x=/fr/": ("a.org", "", None),
        "http://É.org/fr/\nü": ("É.org", "/fr/\nü", "org/fr/"),
        "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None),
    }
    table = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(cases)], SCHEMA)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in judge_urls(table, RULES).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert judge_urls(table.where("false"), RULES).count() == 0
    without_model = judge_urls(table, {"net/": "block"}).collect()
    assert all(r["score"] is None and (r["verdict"] == "allow") == (r["rule"] is None) for r in without_model)


def test_scores_equal_plain_counting(spark):
    draw = random.Random(4)
    texts = [("".join(draw.choice("abc/." if good else "abx0-") for _ in range(draw.randint(3, 30))) + " ", good)
             for good in (True, False) for _ in range(60)]
    table = spark.createDataFrame(texts, "text string, accepted boolean")
    got = table.select("text", fit_model(table).score(F.col("text")).alias("score")).collect()

    seen = [Counter(), Counter()]
    for text, good in texts:
        padded = " " * ORDER + text
        for i in range(ORDER, len(padded)):
            for size in range(ORDER + 1):
                seen[good][padded[i - size:i], padded[i]] += 1
    uses = Counter()
    for counter in seen:
        for (context, _), n in counter.items():
            uses[context] += n

    def chance(context, character, good):
        shorter = chance(context[1:], character, good) if context else 1 / len(ALPHABET)
        total = sum(seen[good][context, c] for c in ALPHABET)
        return (seen[good][context, character] + SMOOTHING * shorter) / (total + SMOOTHING)

    for r in got:
        padded = " " * ORDER + r["text"]
        total = 0.0
        for i in range(ORDER, len(padded)):
            context = next(c for c in (padded[i - size:i] for size in range(ORDER, -1, -1)) if uses[c] >= MIN_SHARE * uses[""])
            total += log(chance(context, padded[i], True) / chance(context, padded[i], False))
        assert r["score"] == pytest.approx(total / len(r["text"]), abs=1e-3)


def test_unseen_urls_are_told_apart(spark):
    # Made-up URLs: readable paths on accepted hosts, random digits on rejected ones.
    draw = random.Random(6)
    words = ["news", "garden", "history", "travel", "science", "recipes", "music", "letters"]

    def url(host, good):
        path = "/".join(draw.choice(words) for _ in range(3)) if good else "".join(draw.choice("0123456789xz") for _ in range(18))
        return f"https://{host}/{path}"

    rows = [(i, url(f"{'a.org/fr' if i % 2 else 'b.net'}", i % 2 == 1), "x", "y") for i in range(600)]
    rows += [(1000 + i, url("c.com", i % 2 == 1), "x", "y") for i in range(200)]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).where("rule IS NULL").collect()
    right = sum((r["verdict"] == "allow") == (r["page_id"] % 2 == 1) for r in got)
    assert len(got) == 200 and right >= 190
