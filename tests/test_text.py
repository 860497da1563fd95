"""Tokens and hashed term counts, checked against a plain-Python MurmurHash3."""

from __future__ import annotations

from collections import Counter

from tabml.operators import text


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit written out in plain Python, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


# Made-up remarks with odd spacing, mixed case and scripts, and a repeated job.
REMARKS = [
    ("j1", "  Ölstand OK\tpump  FAILED,  retried. "),
    ("j2", ""),
    ("j3", None),
    ("j4", "ΣΑΣ naïve İstanbul ПРОВЕРКА ok ok ok"),
    ("j4", "ΣΑΣ naïve İstanbul ПРОВЕРКА ok ok ok"),
    ("j5", "a b c\nd"),
]


def python_tokens(s):
    return [] if s is None else s.lower().split()


def test_tokens_match_python(spark):
    df = spark.createDataFrame(REMARKS, "job_ref string, remarks string")
    got = sorted((r["job_ref"], r["position"], r["token"]) for r in text.tokenize(df, "job_ref", "remarks").collect())
    expected = sorted((k, i, t) for k, s in REMARKS for i, t in enumerate(python_tokens(s)))
    assert got == expected


def test_buckets_match_murmur3(spark):
    df = spark.createDataFrame(REMARKS, "job_ref string, remarks string").dropDuplicates(["job_ref"])
    got = {(r["job_ref"], r["bucket"]): r["n_terms"] for r in text.term_buckets(df, "job_ref", "remarks").collect()}
    expected = Counter()
    for k, s in dict(REMARKS).items():
        for t in python_tokens(s):
            expected[(k, murmur3_32(t.encode("utf-8")) % (1 << 18))] += 1
    assert got == dict(expected)


def test_murmur3_known_values():
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) == 613153351
