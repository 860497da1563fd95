"""Group near-duplicate documents with SuperMinHash signatures, banding and exact verification.

A signature has one value per slot.  Every shingle visits the slots in an order of its own and leaves
there its turn plus a random fraction; the least value stays.  As soon as every slot has been visited,
later turns cannot win and are skipped.  The turns of one shingle are correlated, which makes the
estimate of similarity less noisy than with independent hashes.

Documents with equal shingle sets are handled as one.  The others are candidates where bands of their
signatures agree: in small buckets all of them, in large ones each with the most central documents.  Candidates
are compared in rounds, in which every group tries a few documents of other groups and joins those that are
similar enough, so pairs inside a group are never compared.

Links that are still missing lead from one group of a large bucket to another.  There, most texts are edited
copies of a central one, so they are compared by how they differ from it: similar texts differ in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.arrow import flushed, text_bytes, text_slices
from tabml.llm.components import connected_components
from tabml.llm.hashing import long_word_hashes, mix, run_hashes
from tabml.llm.tables import discard, stored

SLOTS = 127  # prime, so that any step visits every slot
BANDS, ROWS = 25, 5
# In buckets of up to this many different shingle sets, all pairs are compared.  In larger ones every
# set is first compared with so many central ones.
SMALL_BUCKET = 16
LEADERS = 4
# Each round of comparisons tries so many times more candidates for each group than the one before.
MORE = 32
SLICE = 1 << 20

SIGNED = pa.schema([("size", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))])


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``width`` words of each text, A-Z taken as a-z.  A text
    with fewer words has one run, all of it; one without words has none."""
    hashes, first = long_word_hashes(texts, lower=True)
    runs = run_hashes(hashes, width)
    sets = []
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= width:
            sets.append(np.unique(runs[low:high - width + 1]))
        else:
            sets.append(run_hashes(hashes[low:high], high - low) ^ np.uint64(high - low) if high > low else hashes[:0])
    return sets


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values per set; equal values in a slot estimate the Jaccard similarity."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([np.empty(0, np.uint64), *sets])
    slots = np.full(len(sets) * SLOTS, ~np.uint64(0))
    place = (items % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + ((items >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for turn in range(SLOTS):
        if not len(items):
            break
        fraction = mix(items, np.full(1, turn, np.uint64)) >> np.uint64(8)
        np.minimum.at(slots, owner * SLOTS + place, fraction | np.uint64(turn << 56))
        open_ = (slots.reshape(-1, SLOTS) == ~np.uint64(0)).any(axis=1)[owner]
        owner, items, step = owner[open_], items[open_], step[open_]
        place = (place[open_] + step) % SLOTS
    return slots.reshape(-1, SLOTS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    parts = signatures[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS):
        keys = mix(keys, parts[:, :, row])
    return keys.view(np.int64)


def add_signatures(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with ``size`` (of the shingle set), ``node`` (its digest) and ``bands``."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE):
            sets = shingle_sets(text_bytes(batch), width)
            keys = band_keys(super_minhash(sets))
            digest = [int(mix(mix(s, s >> np.uint64(17)).sum(keepdims=True), np.full(1, len(s), np.uint64), 1).view(np.int64)[0])
                      for s in sets]
            bands = pa.ListArray.from_arrays(np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
            yield pa.record_batch([batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.int64()), bands],
                                  names=["doc", "size", "node", "bands"])

    return docs.select("doc", "text").mapInArrow(sign, "doc long, size long, node long, bands array<long>")


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, checked on the full sets.  ``component_id`` is the smallest ``doc_id`` that
    links lead to, and ``kept`` marks the document that bears it.

    Links are looked for where signatures agree.  A pair can be missed only if no band of the two agrees
    (about 1 in 20,000 pairs at a similarity of 0.8).

    NULL, empty and blank texts have no shingles and are linked with nothing.  A NULL ``doc_id`` counts
    as the largest.  Repeated rows are linked with each other.  Other columns are ignored.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc"), F.col("text").cast("string").alias("text"))
    signed = stored(add_signatures(texts, width), "signatures")
    sets = stored(signed.where("size > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("size").alias("size"), F.first("bands").alias("bands")), "shingle-sets")
    groups = _groups(texts, sets, width, percent)
    named = sets.select("node", "doc").join(groups, "node", "left").withColumn("component", F.coalesce("group", "node"))
    least = stored(named.groupBy("component").agg(F.min("doc").alias("least")), "group-names")
    named = stored(named.join(least, "component").select("node", "least"), "components")
    discard(sets)
    whole = signed.select("doc", "size", "node").join(named, "node", "left").withColumn(
        "least", F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc")))

    def identity(column: str) -> Column:
        return F.nullif(F.col(column), F.lit(last))

    return whole.select(identity("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                        identity("least").alias("component_id"), (F.col("doc") == F.col("least")).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate group.

    The document with the smallest ``doc_id`` stays, and of repeated rows one.
    """
    last = F.lit((1 << 63) - 1)
    kept = near_duplicates(docs, width, percent).where("kept").select(F.coalesce("doc_id", last).alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), last).alias("kept_id"),
                       F.xxhash64("text").alias("copy"))
    return rows.join(kept, "kept_id", "left_semi").dropDuplicates(["kept_id", "copy"]).select("row.*")


def _groups(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``group`` of the nodes (different shingle sets) that share a bucket with others."""
    banded = sets.select("node", F.explode("bands").alias("bucket"))
    # What is joined to buckets or groups is written first: a join of two plain tables can split a large one.
    sizes = stored(banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
    shared = stored(banded.join(sizes, "bucket"), "shared-buckets")

    # The document whose bands agree with most others is the likely origin of its group.
    central = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    ranked = stored(shared.join(central, "node"), "ranked-buckets")
    large = ranked.where(F.col("members") > SMALL_BUCKET)
    leaders = stored(
        large.groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(LEADERS))).agg(F.max(F.struct("weight", "node")).alias("leader"))
        .select("bucket", F.col("leader.node").alias("other"), F.col("leader.weight").alias("other_weight")), "central-documents")
    small = ranked.where(F.col("members") <= SMALL_BUCKET)
    members = small.select("bucket", F.col("node").alias("other"), F.col("weight").alias("other_weight"))
    met = large.join(leaders, "bucket").select("node", "other", "other_weight").unionByName(
        small.join(members, "bucket").select("node", "other", "other_weight"))
    pairs = stored(met.where("node != other").groupBy("node", "other").agg(
        F.struct(F.count("*").alias("bands"), F.first("other_weight").alias("weight")).alias("promise")), "candidate-pairs")

    single = stored(shared.select("node", F.col("node").alias("group")).distinct(), "groups")
    full = _full_sets(texts, sets.join(single, "node", "left_semi").select("node", "doc"), width)
    groups = _joined(pairs, single, full, percent)
    discard(leaders, sizes, shared)
    groups = _joined_across(large.select("bucket", "node", "weight"), groups, full, percent)
    discard(ranked, full)
    return groups


def _joined(pairs: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``groups`` after joining those between which one of ``pairs`` is similar enough.

    In each round every group tries its most promising pairs; the more rounds it takes, the more at once.
    As soon as there are no more pairs than texts, one last round tries them all.
    Links are kept between groups only, so there are never more of them than groups.  Deletes both inputs.
    """
    def apart(table: DataFrame) -> DataFrame:
        ends = groups.withColumnsRenamed({"node": "other", "group": "other_group"})
        return table.join(groups, "node").join(ends, "other").where("group != other_group").select(
            "node", "other", "promise", "group", "other_group")

    tries, left, texts = 1, stored(apart(pairs), "pairs-between-groups"), full.count()
    discard(pairs)
    while count := left.count():
        if count <= texts:
            links = _verified(left, full, percent)
            groups = _regrouped(groups, links)
            discard(links)
            break
        offered = left.select(
            F.explode(F.array("group", "other_group")).alias("taker"), F.pmod(F.xxhash64("node", "other"), F.lit(tries)).alias("part"),
            "promise", F.struct("node", "other", "group", "other_group").alias("pair"))
        chosen = stored(offered.groupBy("taker", "part").agg(F.max_by("pair", F.struct("promise", "pair")).alias("pair"))
                        .select("pair.*").distinct(), "chosen-pairs")
        links = _verified(chosen, full, percent)
        groups = _regrouped(groups, links)
        rest, left = left, stored(apart(left.join(chosen, ["node", "other"], "left_anti").select("node", "other", "promise")),
                                  "pairs-between-groups")
        discard(rest, chosen, links)
        tries *= MORE
    discard(left)
    return groups


def _regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` connect.  Deletes ``groups`` if anything changes."""
    if links.isEmpty():
        return groups
    merged = connected_components(links).select(F.col("node").alias("group"), "component")
    joined = stored(groups.join(merged, "group", "left").select("node", F.coalesce("component", "group").alias("group")), "groups")
    discard(groups)
    return joined


def _joined_across(buckets: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``groups`` after joining those that share one of ``buckets`` and hold two texts that are similar enough.

    Buckets with more than one group form families, each with its most central text.  A text's *difference* holds
    the shingles that only it or only the central one has.  Two texts differ in exactly those shingles that one of
    their differences has and the other lacks.  So if they are similar, either both resemble the central text,
    or their differences share many shingles, and then one that comes early in an order from rare to common.
    """
    grouped = stored(buckets.join(groups, "node"), "grouped-buckets")
    top = stored(grouped.groupBy("bucket").agg((F.min("group") < F.max("group")).alias("mixed"), F.max(F.struct("weight", "node")).alias("top"))
                 .where("mixed").select("bucket", F.col("top.node").alias("b")), "mixed-buckets")
    met = stored(grouped.join(top, "bucket").select(F.col("node").alias("a"), "b", "weight").distinct(), "bucket-families")
    families = stored(met.join(connected_components(met), F.col("a") == F.col("node")).select("node", "component", "weight").distinct(), "families")
    centres = stored(families.groupBy("component").agg(F.max(F.struct("weight", "node")).alias("top"))
                     .select("component", F.col("top.node").alias("other")), "family-centres")
    placed = stored(families.join(centres, "component").select("node", "other"), "texts-of-families")
    promise = F.struct(F.lit(0).alias("bands"), F.lit(0).alias("weight")).alias("promise")
    groups = _joined(stored(placed.select("node", "other", promise), "pairs-with-centres"), groups, full, percent)

    centre = stored(full.join(centres.select("other").distinct(), full["node"] == F.col("other")).select(
        "other", F.col("shingles").alias("central")), "central-shingles")
    different = F.concat(F.array_except("shingles", "central"), F.array_except("central", "shingles"))
    shingles = stored(
        placed.join(full, "node").join(centre, "other").join(groups, "node")
        .select("node", "group", F.col("other").alias("centre"), F.size("shingles").alias("size"), different.alias("different"))
        .select("node", "group", "centre", "size", F.size("different").alias("width"), F.explode("different").alias("shingle")), "differences")
    common = stored(shingles.groupBy("centre", "shingle").agg(
        F.count("*").alias("uses"), (F.min("group") < F.max("group")).alias("common")).where("common").drop("common"), "common-differences")
    used = stored(shingles.join(common, ["centre", "shingle"]), "uses-of-common-differences")

    # ``left`` counts the common shingles of a difference from this one on.  The sizes of similar texts differ by
    # at most ``percent``, and their differences by a share of both sizes.
    ordered = used.groupBy("node", "group", "centre", "size", "width").agg(
        F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("order"))
    early = stored(
        ordered.select("*", F.size("order").alias("total"), F.posexplode("order").alias("place", "use"))
        .select("node", "group", "centre", "size", "width", (F.col("total") - F.col("place")).alias("left"), "use.shingle")
        .where(percent * F.col("left") >= percent * F.col("width") - (100 - percent) * F.col("size")), "early-differences")

    def other(table: DataFrame) -> DataFrame:
        return table.select("centre", "shingle", *(F.col(c).alias(f"other_{c}") for c in table.columns if c not in ("centre", "shingle")))

    possible = (2 * (100 + percent) * F.least("left", "other_left") >= (100 + percent) * (F.col("width") + F.col("other_width"))
                - (100 - percent) * (F.col("size") + F.col("other_size")))
    # Whole groups first, so that the pairs inside a large group are never formed.
    summary = stored(early.groupBy("centre", "shingle", "group").agg(
        F.max("left").alias("left"), F.min("width").alias("width"), F.max("size").alias("size")), "early-groups")
    meeting = stored(summary.join(other(summary), ["centre", "shingle"]).where("group < other_group").where(possible)
                     .select("centre", "shingle", "group", *(f"other_{c}" for c in ("group", "left", "width", "size"))), "meeting-groups")
    # Of a large group, only texts that may be similar to one of the other group are looked at one by one.
    near = (meeting.join(early, ["centre", "shingle", "group"]).where(possible)
            .select("centre", "shingle", "other_group", "node", "left", "width", "size"))
    pairs = stored(near.join(other(early), ["centre", "shingle", "other_group"]).where(possible)
                   .select("node", F.col("other_node").alias("other"), promise).distinct(), "pairs-across-groups")
    discard(grouped, top, met, families, centres, placed, centre, shingles, common, used, early, summary, meeting)
    return _joined(pairs, groups, full, percent)


def _full_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of the wanted nodes, from the text of one document each."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in text_slices(batches, limit=SLICE):
                yield from zip(batch.column("node").to_pylist(),
                               [s.view(np.int64) for s in shingle_sets(text_bytes(batch), width)], strict=True)
        yield from flushed(rows(), schema, lambda row: row[1].nbytes)

    found = texts.join(wanted, "doc").select("node", "text").mapInArrow(shingle, "node long, shingles array<long>")
    return stored(found, "full-shingle-sets")


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the groups of pairs whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    union = F.size("shingles") + F.size("other_shingles") - common
    return stored(
        pairs.join(full, "node").join(full.select(F.col("node").alias("other"), F.col("shingles").alias("other_shingles")), "other")
        .where(100 * common >= percent * union)
        .select(F.least("group", "other_group").alias("a"), F.greatest("group", "other_group").alias("b")).distinct(), "verified-links")
