"""Repeated passages and near-duplicates against brute force, on small awkward corpora."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tabml.llm import repeats
from tabml.llm.components import connected_components
from tabml.llm.near_dups import near_duplicates, without_near_duplicates
from tabml.llm.substring_dups import drop_repeated_passages
from tabml.llm.suffix_dups import drop_repeated_bytes, without_later_copies, without_repeated_bytes
from tests.llm.conftest import prose

PASSAGE, LINE = prose(80, 50), prose(14, 51)
TEXTS = [
    None, "", " \n ", "short", f"{prose(30, 1)} {PASSAGE} {prose(40, 2)}", f"{PASSAGE} {prose(9, 3)}",
    f"{prose(200, 4)}\n{PASSAGE}", f"{LINE} {prose(60, 5)} {LINE}", prose(300, 6), prose(300, 6), "la " * 400,
    f"{PASSAGE[9:]} {prose(20, 7)} {PASSAGE[:-9]}", "é" * 700, prose(120, 8) + " \x00\x85 " + prose(5, 9)]
IDS = [3, 4, 5, 6, 17, 16, 15, 14, 13, 12, 11, None, 9, 9]


def removed_words(texts, ids, window):
    order = [repeats.NO_ID if i is None else i for i in ids]
    words = [(t or "").encode().split() for t in texts]
    first: dict[tuple, int] = {}
    for i, w in zip(order, words, strict=True):
        for k in range(len(w) - window + 1):
            run = tuple(w[k:k + window])
            first[run] = min(first.get(run, i), i)
    for i, w in zip(order, words, strict=True):
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        yield len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()


def removed_bytes(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = {j for k in range(len(d) - length + 1) if seen[d[k:k + length]] > 1 for j in range(k, k + length)}
        spans = sum(j - 1 not in gone for j in gone)
        yield len(d), len(gone), spans, bytes(x for j, x in enumerate(d) if j not in gone)


@pytest.mark.parametrize("window", [8, 50])
def test_passages_equal_brute_force(make_docs, window):
    got = Counter(tuple(r) for r in drop_repeated_passages(make_docs(TEXTS, IDS), window).collect())
    assert got == Counter((i, *row) for i, row in zip(IDS, removed_words(TEXTS, IDS, window), strict=True))


@pytest.mark.parametrize("length", [40, 400])
def test_byte_strings_equal_brute_force(make_docs, length):
    got = Counter((*r[:4], bytes(r["kept"])) for r in drop_repeated_bytes(make_docs(TEXTS, IDS), length).collect())
    assert got == Counter((i, *row) for i, row in zip(IDS, removed_bytes(TEXTS, length), strict=True))


def test_long_texts_are_cut_into_parts_without_a_seam(make_docs, monkeypatch):
    long = prose(2000, 20)
    texts = [long, f"{prose(3, 21)} {long}", prose(900, 22)]
    for words in (True, False):
        repeat = repeats.Repeat(50 if words else 400, words, later_only=False)
        whole = repeat.regions([long.encode()])
        covered = set()
        monkeypatch.setattr(repeats, "PART_BYTES", 3000)
        for at, part in repeat.parts(long.encode()):
            _, low, span, *_ = repeat.regions([part])
            for a, n in zip(low, span, strict=True):
                windows = set(range(at + a, at + a + n + 1))
                assert not windows & covered
                covered |= windows
        monkeypatch.undo()
        assert covered == {w for a, n in zip(whole[1], whole[2], strict=True) for w in range(a, a + n + 1)}
    got = {r["doc_id"]: r["n_removed"] for r in drop_repeated_passages(make_docs(texts)).collect()}
    assert got == {0: 0, 1: 2000, 2: 0}


def test_texts_keep_their_columns(make_docs):
    docs = make_docs(TEXTS, IDS)
    out = without_repeated_bytes(docs)
    assert out.schema.names == docs.schema.names
    expected = Counter((i, None if t is None else kept.decode("utf-8", "ignore"))
                       for i, t, (*_, kept) in zip(IDS, TEXTS, removed_bytes(TEXTS, 400), strict=True))
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == expected
    assert without_repeated_bytes(make_docs([])).count() == 0
    assert drop_repeated_passages(make_docs([])).count() == 0


def test_first_copies_stay(make_docs):
    """Passages and long strings without spaces leave the later documents only, with spacing kept."""
    token, long = "x" * 20, "".join(prose(90, 60).split())
    texts = [f"{prose(20, 61)}\n{PASSAGE}", f"a  {token}\n{PASSAGE} \tb", f"{long} c", f"d {long}", None, "", PASSAGE]
    docs = make_docs(texts, [1, 2, 3, 4, 5, 6, None])
    out = {r["doc_id"]: r["text"] for r in without_later_copies(docs).collect()}
    assert out == {1: texts[0], 2: f"a  {token}\nb", 3: texts[2], 4: "d ", 5: None, 6: "", None: ""}
    assert without_later_copies(docs).columns == docs.columns
    assert without_later_copies(make_docs([])).count() == 0


def shingles(text, width=4):
    w = (text or "").lower().encode().split()
    return {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def test_near_duplicates_equal_exact_links(make_docs):
    base = prose(150, 30).split()
    copies = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(0, 150, 5)]
    half = " ".join(base[:75] + prose(75, 31).split())
    texts = [*TEXTS, " ".join(base), " ".join(base).upper(), *copies, half, "two words", "Two  Words", "one"]
    ids = [*range(500, 500 + len(TEXTS)), *range(len(texts) - len(TEXTS))]
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)), key=lambda k: ids[k])
                group[y] = x
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(make_docs(texts, ids)).collect()}
    assert got == {ids[i]: (len(sets[i]), ids[find(i)], find(i) == i) for i in range(len(texts))}


def test_links_far_from_central_texts_are_found(make_docs):
    """Two copies each are edited at the same four places, with different words.  They are similar enough to
    each other but to no other copy, while all copies have much in common."""
    base, texts = prose(150, 32).split(), []
    for places in random.Random(5).sample(list(combinations(range(4, 145, 5), 4)), 300):
        for _ in range(2):
            texts.append(" ".join(f"new{len(texts)}x{k}" if k in places else word for k, word in enumerate(base)))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(make_docs(texts)).collect()}
    assert got == {i: i // 2 * 2 for i in range(len(texts))}


def test_one_row_of_each_group_stays(make_docs):
    texts = [prose(90, 40), prose(90, 40), prose(90, 41), None, "", prose(90, 41)]
    out = without_near_duplicates(make_docs(texts, [5, 2, 7, 1, None, 7]))
    assert Counter(r["doc_id"] for r in out.collect()) == Counter([2, 7, 1, None])
    assert out.columns == make_docs([]).columns and without_near_duplicates(make_docs([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
