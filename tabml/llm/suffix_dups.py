"""Remove byte strings that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.llm.arrow import flushed, text_bytes, text_slices
from tabml.llm.hashing import WHITE_SPACE
from tabml.llm.repeats import Repeat, covered, keyed, repeated_spans
from tabml.llm.tables import stored

KEPT_BYTES = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])


def drop_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that also starts anywhere
    else, in the same document or another.  Strings are judged on the input and may overlap; ``n_spans``
    counts the separate stretches removed.  What is kept may begin or end inside a character.

    NULL texts are empty.  Repeated rows lose all text that is ``length`` bytes or longer, whatever
    their ``doc_id``, which may be NULL.  Other columns are ignored; no rows give no rows.
    """
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in text_slices(batches):
                names, spans = batch.column("doc_id").to_pylist(), batch.column("spans")
                for i, text in enumerate(text_bytes(batch)):
                    gone = covered(spans[i], len(text))
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
                    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if len(text) else 0
                    yield names[i], len(text), len(text) - len(kept), runs, kept
        yield from flushed(rows(), KEPT_BYTES, lambda row: len(row[4]))

    spans = repeated_spans(docs, Repeat(length, words=False, later_only=False))
    return (keyed(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "doc", "copy", "text")
            .join(spans, ["doc", "copy"], "left").select("doc_id", "text", "spans")
            .mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with what ``drop_repeated_bytes`` keeps as ``text``, and all other columns as they are.

    Characters that were cut in the middle are dropped, and texts that lose nothing stay unchanged,
    NULL included.
    """
    return _without(docs, Repeat(length, words=False, later_only=False))


def without_later_copies(docs: DataFrame, words: int = 50, length: int = 400) -> DataFrame:
    """``docs`` without text that a document with a smaller ``doc_id`` holds: runs of ``words`` words, then
    strings of ``length`` bytes, which also finds copies in text without spaces.

    The first copy stays whole.  What is left of a text keeps its spacing, and all other columns stay as they
    are.  NULL and empty texts stay unchanged.  A NULL ``doc_id`` counts as larger than any other; rows with the
    same ``doc_id`` never remove each other's text.  No rows give no rows.
    """
    passages_cut = stored(_without(docs, Repeat(words, words=True, later_only=True)), "texts-without-passages")
    return _without(passages_cut, Repeat(length, words=False, later_only=True))


def _without(docs: DataFrame, repeat: Repeat) -> DataFrame:
    def cut(text: bytes, spans: pa.Scalar) -> str | None:
        if not spans.is_valid:
            return None
        data = np.frombuffer(text, np.uint8)
        if repeat.words:
            inside = ~np.isin(data, np.frombuffer(WHITE_SPACE, np.uint8))
            starts = inside & ~np.concatenate([[False], inside[:-1]])
            # A word goes together with the space behind it.
            gone = np.concatenate([[False], covered(spans, int(starts.sum()))])[np.cumsum(starts)]
        else:
            gone = covered(spans, len(text))
        return data[~gone].tobytes().decode("utf-8", "ignore")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = batch.column("spans")
            kept = [cut(text, spans[i]) for i, text in enumerate(text_bytes(batch))]
            yield pa.record_batch([batch.column("row"), pa.array(kept, pa.string())], names=["row", "kept"])

    packed = keyed(docs.select(F.struct("*").alias("row"), "doc_id", "text")).select("row", "doc", "copy", "text")
    rows = packed.join(repeated_spans(docs, repeat), ["doc", "copy"], "left").select("row", "text", "spans")
    schema = T.StructType([rows.schema["row"], T.StructField("kept", T.StringType())])
    text = F.coalesce("kept", F.col("row.text"))
    return rows.mapInArrow(keep, schema).select(F.col("row").withField("text", text).alias("row")).select("row.*")
