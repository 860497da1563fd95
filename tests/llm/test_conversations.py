"""Repairs of made-up conversations against a plain search over all edits."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tabml.llm.conversations import audit_conversations, cheapest_edits, repaired_turns, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, digest string, symbol int"
PATTERN = re.compile("(s?(ua)+)?")


def plain_repair(turns: list[tuple]) -> tuple:
    """Counts of faults, and the cheapest repair found by trying every edit of every turn in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        core = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))
    # Best (cost, letters, repaired) per initials written so far, as far as they matter for what may follow.
    best = {"": (0, "", ())}

    def state(written):
        return written if written in ("", "s") else written[-1]

    def put(table, written, entry):
        if re.fullmatch("s?(ua)*u?", written) and entry < table.get(state(written), ((1 << 60), "", ()))[:3]:
            table[state(written)] = (*entry, written)

    def insert(table):
        for _ in range(3):
            for cost, letters, out, *written in list(table.values()):
                for role in ("user", "assistant"):
                    put(table, "".join(written) + role[0], (cost + 5, letters + "I", (*out, (role, ""))))
        return table

    best = insert({"": (0, "", (), "")})
    for (_, role, text), fault in zip(turns, faults):
        after = {}
        for cost, letters, out, written in best.values():
            put(after, written, (cost + 2, letters + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault == "truncated" else 0
            put(after, written + (role[:1] or "?"), (cost + extra, letters + "K", (*out, (role, text))))
            for other in ("user", "assistant"):
                put(after, written + other[0], (cost + extra + 1, letters + "R", (*out, (other, text))))
        best = insert(after)
    cost, letters, out, _ = min(entry for entry in best.values() if PATTERN.fullmatch(entry[3]))
    return tuple(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, letters, list(out)


def made_up(conversations: int, longest: int, seed: int) -> dict[int, list[tuple]]:
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", "a b.", "Long text. ", "é?", "x"]
    return {c: [(t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool"]), draw.choice(texts) + draw.choice(["", "", str(t) + "."]))
                for t in range(draw.randint(1, longest))] for c in range(conversations)}


def test_repairs_equal_a_plain_search(spark):
    talks = made_up(300, 9, 1) | {1000: made_up(1, 700, 2)[0]}
    rows = [(c, t, role, text, "x", 1) for c, turns in talks.items() for t, role, text in turns]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    audits = audit_conversations(table)
    got = {r["conv_id"]: r for r in audits.collect()}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in transcript_digests(table, audits).collect()}
    repaired = {}
    for r in sorted(repaired_turns(table, audits).collect(), key=lambda r: (r["conv_id"], r["position"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for c, turns in talks.items():
        faults, cost, letters, out = plain_repair(turns)
        r = got[c]
        assert ((r["blank"], r["duplicate"], r["truncated"]), r["cost"], r["audit"]) == (faults, cost, letters), turns
        assert repaired.get(c, []) == out
        assert digests[c] == sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        initials = [role[0] for _, role, _ in turns]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_gaps_nulls_and_no_rows(spark):
    rows = [(1, 5, "user", "Hi."), (1, 9, "assistant", "Ho."), (1, 9, "assistant", "Ho."), (1, None, None, None),
            (2, None, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Ho.")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {r["conv_id"]: r for r in audit_conversations(table).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["duplicate"], got[1]["audit"]) == (3, 1, 1, "DKKD")
    assert (got[2]["gaps"], got[2]["audit"]) == (0, "D") and got[None]["audit"] == "KK"
    empty = table.where("false")
    assert audit_conversations(empty).count() == 0 == transcript_digests(empty, audit_conversations(empty)).count()


def test_no_turns_need_no_edits():
    assert cheapest_edits(b"") == (0, "")
