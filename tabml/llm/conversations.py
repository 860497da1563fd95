"""Repair the turn order of conversations with the fewest edits.

A repaired conversation may start with a system turn; after it come pairs of a user and an assistant turn.
The cheapest way to finish from each point is a vector with one cost per state of that pattern.  Only a few
dozen such vectors occur once their least cost is taken off, so the step over any block of turns is looked up
in tables made beforehand.  Blocks are processed from the end of a conversation; then, from its start, each
block is expanded again to choose the edits, which settles ties the same way wherever blocks begin.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.llm.arrow import flushed

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after a pair.  From each, the role that
# may be written next and the state it leads to.
NEXT = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
COMPLETE = (0, 3)
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# A turn's symbol: its role by initial, and its fault.  One more symbol pads blocks and costs nothing.
INITIALS = "sua"
FAULTS = ("none", "blank", "duplicate", "truncated")
PADDING = 4 * len(FAULTS)
SYMBOLS = PADDING + 1
BLOCK = 3


def edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that uses up a turn, in the order of the letters."""
    if symbol == PADDING:
        yield "", 0, state
        return
    role, fault = divmod(symbol, len(FAULTS))
    yield "D", DELETE, state
    if FAULTS[fault] in ("blank", "duplicate"):
        return
    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
    wanted, after = NEXT[state]
    if role < len(INITIALS) and INITIALS[role] == wanted[0]:
        yield "K", extra, after
    elif role == 0 and state == 0:
        yield "K", extra, 1
    yield "R", REROLE + extra, after


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs to finish from each state if turns may be inserted first; two inserts lead back to where they began."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state][1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def before(symbol: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish before a turn, given those after it."""
    return with_inserts([min(cost + costs[after] for _, cost, after in edits(symbol, state)) for state in range(len(NEXT))])


LAST = with_inserts([0 if state in COMPLETE else 4 * INSERT for state in range(len(NEXT))])


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors less their least cost, and for each of them and each block of ``BLOCK`` symbols the
    vector before the block and what was taken off."""
    vectors, steps = [LAST], []
    for vector in vectors:
        for symbol in range(SYMBOLS):
            costs = before(symbol, vector)
            least = min(costs)
            normal = tuple(cost - least for cost in costs)
            if normal not in vectors:
                vectors.append(normal)
            steps.append((vectors.index(normal), least))
    step, least = np.array(steps).reshape(len(vectors), SYMBOLS, 2).transpose(2, 0, 1)
    # One more symbol in front of the blocks known so far.
    to, cost = step, least
    for _ in range(BLOCK - 1):
        cost = (cost[:, None, :] + least[to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        to = step[to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, to, cost


@lru_cache(1 << 16)
def expand(block: int, after: int, state: int) -> tuple[str, int]:
    """Letters of the cheapest edits over a block, the least in ASCII order of equally cheap ones, and the state
    they lead to.  ``after`` is the vector behind the block."""
    symbols = [block // SYMBOLS ** k % SYMBOLS for k in reversed(range(BLOCK))]
    costs = [tables()[0][after]]
    for symbol in reversed(symbols):
        costs.append(before(symbol, costs[-1]))
    letters = ""
    for symbol in symbols:
        here, behind = costs.pop(), costs[-1]
        while True:
            options = [(letter, to) for letter, cost, to in edits(symbol, state) if cost + behind[to] == here[state]]
            insert = INSERT + here[NEXT[state][1]] == here[state]
            if insert and not (options and options[0][0] < "I"):
                letters, state = letters + "I", NEXT[state][1]
                continue
            letters, state = letters + options[0][0], options[0][1]
            break
    return letters, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair; of equally cheap ones the first
    in ASCII order."""
    _, to, cost = tables()
    padded = np.frombuffer(bytes([PADDING]) * (-len(symbols) % BLOCK) + symbols, np.uint8).reshape(-1, BLOCK)
    blocks = (padded @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
    vectors, total = [0], 0
    for block in reversed(blocks):
        total += int(cost[vectors[-1], block])
        vectors.append(int(to[vectors[-1], block]))
    state = 0
    total += tables()[0][vectors.pop()][state]
    letters = []
    for block in blocks:
        text, state = expand(block, vectors.pop(), state)
        letters.append(text)
    while state not in COMPLETE:
        letters.append("I")
        state = NEXT[state][1]
    return total, "".join(letters)


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one space, and ``digest``, which settles the order within a turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                       F.xxhash64(role, text).alias("digest"))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and rows, read as they are used."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, itemgetter(0))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id``, ``turn``, ``role`` and ``text``, with its faults and their repair.

    ``gaps`` counts turn numbers missing between the first and the last one.  Each turn's first fault counts:
    ``blank`` text, ``duplicate`` of an earlier role and text, or ``truncated``, which is text that does not end
    in ``.``, ``!`` or ``?``.  ``illegal`` counts neighbours other than system-user, user-assistant and assistant-user.

    ``audit`` has one letter per edit of the cheapest repair: Keep, Rerole (1), Delete (2, required for blank and
    duplicate turns) or Insert an empty turn (5); a truncated turn that stays adds 5.  ``cost`` is their sum.  Of
    equally cheap repairs the first in ASCII order counts.

    NULL turns come first, and rows of the same turn are taken by role.  NULL roles and texts count as one space.
    A NULL ``conv_id`` is a conversation of its own.  Other columns are ignored; no rows give no rows.
    """
    turns = _turns(rows)
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    earlier = F.expr("row_number() OVER (PARTITION BY conv_id, digest ORDER BY turn) > 1")
    marks = turns.select("conv_id", "turn", "role", "digest", F.rlike("text", F.lit(WORD_CHARACTER)).alias("filled"),
                         end.isin(*".!?").alias("ended"))
    fault = F.when(~F.col("filled"), 1).when(earlier, 2).when(~F.col("ended"), 3).otherwise(0)
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    role = F.when((F.col("role") != "") & (initial > 0), initial - 1).otherwise(len(INITIALS))
    coded = marks.withColumn("symbol", (role * len(FAULTS) + fault).cast("int"))
    schema = T.StructType([T.StructField("conv_id", rows.schema["conv_id"].dataType), *T._parse_datatype_string(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string").fields])
    id_type = coded.select("conv_id").limit(0).toArrow().schema.field(0).type
    arrow = pa.schema([("conv_id", id_type), *((f.name, pa.int64()) for f in schema.fields[1:-1]), ("audit", pa.string())])

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv_id, group in _conversations(batches):
                symbols, low, last, numbers = bytearray(), None, None, 0
                for _, turn, symbol in group:
                    symbols.append(symbol)
                    if turn is not None and turn != last:
                        low, last, numbers = turn if low is None else low, turn, numbers + 1
                gaps = 0 if last is None else last - low + 1 - numbers
                counts = Counter(symbol % len(FAULTS) for symbol in symbols)
                roles = "".join((INITIALS + "?")[symbol // len(FAULTS)] for symbol in symbols)
                pairs = Counter(map("".join, zip(roles, roles[1:])))
                illegal = pairs.total() - pairs["su"] - pairs["ua"] - pairs["au"]
                yield conv_id, gaps, counts[1], counts[2], counts[3], illegal, *cheapest_edits(bytes(symbols))
        yield from flushed(results(), arrow, lambda row: len(row[-1]))

    return _in_order(coded).select("conv_id", "turn", "symbol").mapInArrow(audit, schema)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    """Each conversation's id and repaired turns.  Its audit comes before its turns."""
    def apply(letters: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state = 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(turns)[2:]
            if letter == "D":
                continue
            wanted, after = NEXT[state]
            if letter == "K" and state == 0 and role[0] == "s":
                after = 1
            state = after
            yield role if letter == "K" else wanted, text

    for conv_id, group in _conversations(batches):
        yield conv_id, apply(next(group)[1], group)


def _with_audits(rows: DataFrame, audits: DataFrame) -> DataFrame:
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    return _in_order(both.withColumn("is_turn", F.col("audit").isNull()), "is_turn").select("conv_id", "audit", "role", "text")


def repaired_turns(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits of ``audit_conversations``: ``conv_id``, ``position``, ``role`` and ``text``.

    Texts are passed on one after another, so a conversation of any length fits.
    """
    both = _with_audits(rows, audits)
    schema = T.StructType([both.schema["conv_id"], *T._parse_datatype_string("position long, role string, text string").fields])
    id_type = both.select("conv_id").limit(0).toArrow().schema.field(0).type
    arrow = pa.schema([("conv_id", id_type), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ((conv_id, i, role, text) for conv_id, group in _repaired(batches) for i, (role, text) in enumerate(group))
        yield from flushed(turns, arrow, lambda row: len(row[3]))

    return both.mapInArrow(repair, schema)


def transcript_digests(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of each repaired conversation as lines of ``role:text``."""
    both = _with_audits(rows, audits)
    schema = T.StructType([both.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    id_type = both.select("conv_id").limit(0).toArrow().schema.field(0).type
    arrow = pa.schema([("conv_id", id_type), ("repaired_sha256", pa.string())])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv_id, group in _repaired(batches):
                hashed = sha256()
                for i, (role, text) in enumerate(group):
                    hashed.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield conv_id, hashed.hexdigest()
        yield from flushed(results(), arrow, lambda row: 64)

    return both.mapInArrow(digest, schema)
