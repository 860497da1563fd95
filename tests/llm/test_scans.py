"""Quality rules, licence scans, vector search and archive audits against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import licenses
from tabml.llm.fixity import damaged_records, record_index, warc_records
from tabml.llm.licenses import PHRASES, license_scan, signatures
from tabml.llm.neighbours import nearest_neighbours
from tabml.llm.quality import host_rates, quality_table
from tests.llm.conftest import prose

TEXTS = [None, "", " \n\t", prose(60, 1), "x y z " * 40, f"{prose(55, 2)}\n# {prose(20, 3)} #\n\n{prose(55, 2)}\n ",
         "a b c\x85d " + prose(70, 4), "$$$ " * 10 + prose(60, 5), prose(60, 1)]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = list(zip(words, words[1:], words[2:], strict=False))
    again = Counter(triples)
    repeated = {k + j for k, t in enumerate(triples) if again[t] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_measures(make_docs):
    docs = make_docs(TEXTS)
    out = quality_table(docs)
    assert out.columns == [c for c in docs.columns if c != "quality"] + ["quality"]
    for r in out.collect():
        assert tuple(r["quality"])[:7] == measures(TEXTS[r["doc_id"]])
        assert not (r["quality"]["base_failed"] and r["quality"]["kept"])
    assert quality_table(make_docs([])).count() == 0


def test_one_soft_failure_counts_only_on_bad_hosts(spark):
    good, odd = prose(80, 6), "$$$ " * 20 + prose(80, 7)
    rows = [(i, good, "tidy") for i in range(500)] + [(500, odd, "tidy"), (501, odd, None), (502, good, None)]
    rows += [(600 + i, odd if i % 2 else good, "messy") for i in range(40)]
    kept = {r["doc_id"]: r["quality"]["kept"] for r in quality_table(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i, text, _ in rows if text == good)
    assert kept[500] and not kept[501] and not any(kept[600 + i] for i in range(1, 40, 2))


def test_hosts_decide_where_failures_are_common(spark):
    """Hosts fail about as often as the whole corpus (0.18), but for one that fails twice as often."""
    good, odd = prose(80, 6), "$$$ " * 20 + prose(80, 7)
    rows = [(1000 * h + i, odd if i % 100 < (36 if h == 9 else 16) else good, f"host{h}") for h in range(10) for i in range(100)]
    kept = {r["doc_id"]: r["quality"]["kept"] for r in quality_table(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, _, _ in rows if not kept[i]} == {9000 + i for i in range(36)}


def test_host_rates_shrink_small_hosts_most(spark):
    rows = [("big", k < 500) for k in range(1000)] + [("small", True)] + [(f"h{j}", k < j) for j in range(5) for k in range(50)]
    rates = {r["host"]: r["rate"] for r in host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["big"] == pytest.approx(0.5, abs=0.01) and rates["h0"] < rates["small"] < 0.9


def test_license_phrases(make_docs):
    texts = [None, "", "Under the MIT License. under-the-mit license", "cc by nc cc by nc", "CC BY-NC 4.0, Apache License, Version 2.0",
             "xcc by nc", "under the mit license", "Licensed under the GNU General Public License, version 3.", prose(50, 8),
             "licensed under cc by nc sa", "word " * 20_000 + "under the mit license", "ccÄ by nc K"]
    got = {r["doc_id"]: r for r in license_scan(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts, labels = [k for k, _ in hits], sorted({label for _, label in hits})
        assert tuple(got[i])[1:6] == (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(got[i]["labels"].split(",")) and 0 <= got[i]["score"] <= 1
    assert got[7]["labels"] == "gpl-3" and got[9]["labels"] == "cc-by-nc,cc-by-nc-sa" and got[8]["labels"] == ""
    assert len(signatures()) > 200 and license_scan(make_docs([])).count() == 0


def test_every_statement_is_looked_at(make_docs):
    """Statements that name a licence without the word itself."""
    names = {"MIT": "mit", "Expat": "mit", "BSD 3-Clause": "bsd-3", "ISC": "isc", "MPL 2.0": "mpl-2", "EPL 2.0": "epl-2", "EUPL 1.2": "eupl",
             "zlib": "zlib", "ODbL": "odbl", "CC0": "cc0", "Artistic 2.0": "artistic-2", "PostgreSQL": "postgresql", "CDDL": "cddl",
             "Creative Commons Attribution": "cc-by", "Creative Commons Attribution-ShareAlike": "cc-by-sa",
             "Creative Commons Attribution-NonCommercial-NoDerivs": "cc-by-nc-nd"}
    rows = license_scan(make_docs([f"Some code, released under {name}." for name in names])).collect()
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in rows} == {i: (label, 0.9) for i, label in enumerate(names.values())}


def test_notices_and_licence_texts(make_docs):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    header = "modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License"
    texts = {header.format("", 3): "gpl-3", header.format("", 2): "gpl-2", header.format("Lesser ", 2.1): "lgpl-2-1",
             header.format("Affero ", 3): "agpl-3", "GNU General Public License v3.0": "gpl-3",
             "distributed under the terms of the " + header.format("", 3)[29:]: "gpl-3",
             "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
             "Permission is hereby granted, free of charge, to any person": "mit", f"{bsd} you keep this.": "bsd-2",
             f"{bsd} you keep this. Neither the name of the owner": "bsd-3",
             "released under MIT. License CC0 for images": "cc0,mit"}
    rows = license_scan(make_docs(list(texts))).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == dict(enumerate(texts.values()))


def test_every_notice_is_recognised(make_docs):
    rows = license_scan(make_docs([f"Note: {text.title()}." for _, text in licenses.NOTICES])).orderBy("doc_id").collect()
    assert [(label, label in r["labels"].split(",")) for (label, _), r in zip(licenses.NOTICES, rows, strict=True)] == [
        (label, True) for label, _ in licenses.NOTICES]
    assert len({text for _, text in licenses.NOTICES}) == len(licenses.NOTICES)


def test_stronger_signature_hides_weaker_ones_inside_it(make_docs):
    rows = license_scan(make_docs(["Released under the BSD 3-Clause license", "SPDX-License-Identifier: LGPL-2.1"])).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == {0: "bsd-3", 1: "lgpl-2-1"}


def test_vector_search_reaches_recall_and_exact_scores(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(1500, 16)) + random.integers(0, 5, (1500, 1))).astype(np.float32)
    vectors[200:500] = vectors[200]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9000, None, "x"), (9020, [0.0] * 16, "x"), (9040, [float("nan")] * 16, "x"), (9060, [None] * 16, "x"), (9080, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, query string")
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20))
    wide, hits = vectors.astype(np.float64), 0
    for query, got in found.items():
        scores = (wide * wide[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        assert [rank for rank, _, _ in got] == list(range(1, 11)) and all(s == scores[i] for _, i, s in got)
        assert got == sorted(got, key=lambda x: (-x[2], x[1]))
        hits += len({i for _, i, _ in got} & set(order))
    assert hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0])], schema)
    got = [tuple(r) for r in nearest_neighbours(few, "vec_id = 0").orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    assert nearest_neighbours(spark.createDataFrame([], schema), "vec_id = 0").count() == 0


def test_audit_finds_exactly_the_damage(spark):
    pages = [(i, f"https://example.org/{i}", prose(300, i)) for i in range(400)] + [(None, "u", "h"), (400, None, None)]
    records = warc_records(spark.createDataFrame(pages, "page_id long, url string, html string"), "2024-01-01T00:00:00Z", 150)
    kept = records.collect()
    index = record_index(records)
    offsets = {r["record_id"]: r["offset"] for r in index.collect()}
    for archive in {r["archive"] for r in kept}:
        place = 0
        for r in sorted((r for r in kept if r["archive"] == archive), key=lambda r: r["record_id"]):
            head, body = bytes(r["record"]).split(b"\r\n\r\n", 1)
            assert offsets[r["record_id"]] == place and int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4
            place += len(r["record"])
    replica = index.where("record_id NOT IN (3, 149)").withColumn(
        "digest", F.when(F.col("record_id") == 310, F.sha2(F.lit(b"broken"), 256)).otherwise(F.col("digest")))
    found = {(r["record_id"], r["damage"]) for r in damaged_records(index, replica).collect()}
    assert found == {(3, "missing"), (149, "missing"), (310, "changed")}
    assert {r["damage"] for r in damaged_records(replica, index).collect()} == {"extra", "changed"}
    assert damaged_records(index, index).count() == 0 and damaged_records(index.limit(0), index.limit(0)).count() == 0
