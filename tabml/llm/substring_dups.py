"""Remove passages that an earlier document already holds, by doubling the compared length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.arrow import flushed, text_bytes, text_slices
from tabml.llm.repeats import Repeat, covered, keyed, repeated_spans

KEPT_WORDS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string())])


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a smaller
    ``doc_id``.  Runs are judged on the input; words are separated by ASCII white space, and the kept
    ones are joined by single spaces.  Runs of a quarter of the length are compared first, then only those that
    repeat at half of it, and what still repeats at full length.

    NULL texts have no words.  A NULL ``doc_id`` counts as larger than any other; rows with the same
    ``doc_id`` never remove each other's words.  Other columns are ignored.
    """
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in text_slices(batches):
                names, spans = batch.column("doc_id").to_pylist(), batch.column("spans")
                for i, text in enumerate(text_bytes(batch)):
                    words = text.split()
                    gone = covered(spans[i], len(words))
                    kept = [words[k] for k in np.flatnonzero(~gone)] if gone.any() else words
                    yield names[i], len(words), len(words) - len(kept), b" ".join(kept)
        yield from flushed(rows(), KEPT_WORDS, lambda row: len(row[3]))

    spans = repeated_spans(docs, Repeat(window, words=True, later_only=True))
    return (keyed(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "doc", "copy", "text")
            .join(spans, ["doc", "copy"], "left").select("doc_id", "text", "spans")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string"))
