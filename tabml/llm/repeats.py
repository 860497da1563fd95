"""Find text that repeats anywhere in a corpus, without comparing documents and without sorting
every position.

A *window* is a run of ``length`` units (words or bytes).  Each window has an *anchor*: the place in
its first part where a hash is least.  Equal windows have equal anchors, and neighbouring windows
mostly share one, so a text falls into *regions* of windows with the same anchor, a few for every
window length.  Repeats are then looked for level by level, at growing lengths:

1. the run that follows the anchor, at doubling lengths up to half a window (bytes: two thirds of one, at
   once): regions whose run occurs only once at one length are not looked at at the next;
2. the whole region: if it occurs elsewhere, all its windows repeat;
3. the single windows of the regions left, one region for each different text.

Runs are compared by two independent 64-bit hashes from the second step on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.arrow import text_bytes, text_slices
from tabml.llm.hashing import Runs, byte_units, gram_hashes, least_in_window, run_hashes, word_hashes
from tabml.llm.tables import discard, stored

# Texts are worked on in parts of about this many bytes.
PART_BYTES = 1 << 20
NO_ID = (1 << 63) - 1

REGION = [("doc", pa.int64()), ("copy", pa.int64()), ("low", pa.int64()), ("span", pa.int32()),
          ("full", pa.int64()), ("check", pa.int64())]
WINDOW = pa.schema([("doc", pa.int64()), ("copy", pa.int64()), ("low", pa.int64()),
                    ("full", pa.int64()), ("check", pa.int64())])


@dataclass(frozen=True)
class Repeat:
    """What counts as a repeat: windows of ``length`` words or bytes; with ``later_only``, only
    those that also start in a document with a smaller id, otherwise all that start twice."""

    length: int
    words: bool
    later_only: bool

    @property
    def levels(self) -> list[int]:
        """Lengths of the runs after the anchor that are compared one after another.  A longer last one gives
        more regions, but fewer single windows, of which a region of bytes has many."""
        return [max(1, self.length // 4), self.length // 2] if self.words else [2 * self.length // 3]

    def parts(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """The text in parts of bounded size, each with the number of units before it.  Parts
        overlap so that every window lies in exactly one of them."""
        if len(text) <= PART_BYTES:
            yield 0, text
            return
        units = text.split() if self.words else text
        step = PART_BYTES // 8 if self.words else PART_BYTES
        for at in range(0, max(1, len(units) - self.length + 1), step):
            part = units[at:at + step + self.length - 1]
            yield at, b" ".join(part) if self.words else part

    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Units of all texts, each text's first unit, and the hashes that anchors are chosen by."""
        if self.words:
            units, first = word_hashes(texts)
            return units, first, run_hashes(units, 4)
        data = np.frombuffer(b"".join(texts), np.uint8)
        return byte_units(data), np.cumsum([0, *map(len, texts)]), gram_hashes(data)

    def regions(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text index, first window, number of further windows, two hashes of each region, and one of its run
        at each level."""
        units, first, grams = self.units(texts)
        width = self.length - self.levels[-1] + 1 - (len(units) - len(grams))
        anchor = least_in_window(grams, width)[:max(0, len(units) - self.length + 1)]
        if not len(anchor):
            return tuple(np.empty(0, np.int64) for _ in range(5 + len(self.levels)))
        start = np.arange(len(anchor))
        text = np.searchsorted(first, start, "right") - 1
        inside = start + self.length <= first[text + 1]
        change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~inside[:-1] | ~inside[1:], [True]])
        low, high = np.flatnonzero(inside & change[:-1]), np.flatnonzero(inside & change[1:])
        runs, size = Runs(units), high - low + self.length
        return (text[low], low - first[text[low]], high - low, runs.hash(low, size).view(np.int64),
                runs.hash(low, size, 1).view(np.int64), *(runs.hash(anchor[low], n).view(np.int64) for n in self.levels))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc`` and ``copy`` tell documents apart even where ids are NULL or repeated: rows that agree
    in both have the same text.  NULL ids sort last."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                             "copy": F.xxhash64(text)})


def repeated_spans(docs: DataFrame, repeat: Repeat) -> DataFrame:
    """``doc``, ``copy`` and ``spans`` (an array of ``low``, ``high``) of the text that repeats."""
    texts = keyed(docs).select("doc", "copy", "text")
    runs = [*(f"run_of_{n}" for n in repeat.levels[:-1]), "near"]
    schema = pa.schema([*REGION, *((name, pa.int64()) for name in runs)])

    def find_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=PART_BYTES):
            parts = [(i, at, part) for i, text in enumerate(text_bytes(batch)) for at, part in repeat.parts(text)]
            # A long text has parts of its own; short ones are worked on together.
            groups = [parts] if len(parts) == batch.num_rows else [[p] for p in parts]
            for group in groups:
                where, low, span, *hashes = repeat.regions([part for _, _, part in group])
                rows = np.array([i for i, _, _ in group])[where]
                low = low + np.array([at for _, at, _ in group])[where]
                yield pa.record_batch([batch.column("doc").take(pa.array(rows)), batch.column("copy").take(pa.array(rows)),
                                       low, span.astype(np.int32), *hashes], schema=schema)

    def find_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=PART_BYTES):
            for row, text in enumerate(text_bytes(batch)):
                wanted = batch.column("wanted")[row].values
                low, span = (wanted.field(name).to_numpy() for name in ("low", "span"))
                for at, part in repeat.parts(text):
                    units, _, _ = repeat.units([part])
                    mine = (low >= at) & (low < at + max(1, len(units) - repeat.length + 1))
                    sizes = span[mine].astype(np.int64) + 1
                    ends = np.cumsum(sizes)
                    if not len(ends):
                        continue
                    start = np.repeat(low[mine] - at - ends + sizes, sizes) + np.arange(ends[-1])
                    hashes = Runs(units)
                    same = [pa.array(np.full(len(start), batch.column(name)[row].as_py())) for name in ("doc", "copy")]
                    yield pa.record_batch([*same, start + at, hashes.hash(start, repeat.length).view(np.int64),
                                           hashes.hash(start, repeat.length, 1).view(np.int64)], schema=WINDOW)

    alive = stored(texts.mapInArrow(find_regions, ", ".join(
        ["doc long, copy long, low long, span int, full long, check long", *(f"{name} long" for name in runs)])), "regions")
    place = F.struct("doc", "copy", "low")
    seen = (F.min("doc") < F.max("doc")) if repeat.later_only else (F.count("*") > 1)
    for run in runs:
        # Keys are written before they are joined: a join of two plain tables can split a very common key.
        common = stored(alive.groupBy(run).agg(seen.alias("_common")).where("_common").select(run), "common-runs")
        longer = alive.join(common, run)
        before, alive = alive, stored(longer if run == "near" else longer.drop(run), "repeated-regions")
        discard(before, common)

    # Regions with the same text form a kind; several kinds may share only some of their windows.
    kinds = alive.groupBy("near", "full", "check").agg(F.min(place).alias("origin"), F.count("*").alias("copies"))
    kinds = stored(kinds, "region-kinds")
    mixed = stored(kinds.groupBy("near").agg(F.count("*").alias("kinds")).where("kinds > 1")
                   .select("near", F.lit(True).alias("mixed")), "mixed-runs")
    labelled = stored(kinds.join(mixed, "near", "left"), "mixed-kinds")
    sorted_out = stored(
        alive.join(labelled, ["near", "full", "check"])
        .withColumns({
            "gone": (F.col("doc") > F.col("origin.doc")) if repeat.later_only else (F.col("copies") > 1),
            "open": F.coalesce("mixed", F.lit(False)) & (
                (F.col("doc") == F.col("origin.doc")) if repeat.later_only else (place == F.col("origin")))})
        .where("gone OR open").select("doc", "copy", "low", "span", "gone", "open"), "sorted-regions")
    discard(alive, kinds, mixed, labelled)

    wanted = sorted_out.where("open").groupBy("doc", "copy").agg(F.collect_set(F.struct("low", "span")).alias("wanted"))
    windows = stored(texts.join(wanted, ["doc", "copy"]).select("doc", "copy", "text", "wanted").mapInArrow(
        find_windows, "doc long, copy long, low long, full long, check long"), "windows")
    first = [F.min("doc").alias("first")] if repeat.later_only else []
    repeated = stored(windows.groupBy("full", "check").agg(seen.alias("_common"), *first)
                      .where("_common").drop("_common"), "repeated-windows")
    again = windows.join(repeated, ["full", "check"])
    if repeat.later_only:
        again = again.where("doc > first")
    again = stored(again.select("doc", "copy", "low"), "windows-to-remove")
    discard(windows, repeated)

    gone = sorted_out.where("gone").select("doc", "copy", "low", (F.col("low") + F.col("span") + repeat.length).alias("high"))
    single = again.select("doc", "copy", "low", (F.col("low") + repeat.length).alias("high"))
    return gone.unionByName(single).groupBy("doc", "copy").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def covered(spans: pa.Scalar, size: int) -> np.ndarray:
    """One boolean per unit of a text: whether a span covers it."""
    edges = np.zeros(size + 1, np.int64)
    if spans.is_valid:
        np.add.at(edges, spans.values.field("low").to_numpy(), 1)
        np.add.at(edges, spans.values.field("high").to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0
