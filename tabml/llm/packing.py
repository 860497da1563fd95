"""Packing documents into fixed-length training sequences, online and in bounded space.

Each partition keeps a fixed number of open windows.  A document's ids go where they leave the
least room; when they fit nowhere, the fullest window is topped up with their first part and
emitted.  At the end the partition's open windows are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.arrow import flushed, text_bytes, text_slices
from tabml.llm.encoding import chunk_ids

# Windows a partition keeps open.
OPEN_WINDOWS = 16

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece:
    """A run of one document's ids, not yet placed."""

    __slots__ = ("doc", "ids", "start", "total")

    def __init__(self, doc, ids: np.ndarray, start: int, total: int):
        self.doc, self.ids, self.start, self.total = doc, ids, start, total

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.ids[:at], self.start, self.total),
                Piece(self.doc, self.ids[at:], self.start + at, self.total))


def pack_pieces(docs: Iterable[tuple[int, np.ndarray]], size: int,
                windows: int = OPEN_WINDOWS) -> Iterator[list[Piece]]:
    """Yield sequences, each a list of pieces.  All hold ``size`` ids but those cut from the final
    remainder, whose lengths are powers of two, so that no sequence needs padding."""
    open_: list[tuple[int, list[Piece]]] = []  # (free ids, pieces)
    for doc, ids in docs:
        rest = Piece(doc, ids, 0, len(ids))
        while len(rest.ids) >= size:
            whole, rest = rest.cut(size)
            yield [whole]
        while len(rest.ids):
            n = len(rest.ids)
            best = min((i for i, (free, _) in enumerate(open_) if free >= n),
                       key=lambda i: open_[i][0], default=None)
            if best is not None:
                free, pieces = open_[best]
                pieces.append(rest)
                open_[best] = (free - n, pieces)
                if free == n:
                    yield open_.pop(best)[1]
                break
            if len(open_) < windows:
                open_.append((size - n, [rest]))
                break
            fullest = min(range(len(open_)), key=lambda i: open_[i][0])
            free, pieces = open_.pop(fullest)
            head, rest = rest.cut(free)
            yield [*pieces, head]
    open_.sort(key=lambda window: window[0])
    yield from merge_windows([pieces for _, pieces in open_], size)


def merge_windows(windows: list[list[Piece]], size: int) -> Iterator[list[Piece]]:
    """Pour part-filled windows into full ones; what remains goes to sequences of 2^k ids."""
    left = sum(len(p.ids) for w in windows for p in w)
    goal, held, room = 0, [], 0
    for piece in (p for w in windows for p in w):
        while len(piece.ids):
            if not room:
                goal = room = size if left >= size else 1 << (left.bit_length() - 1)
            head, piece = piece.cut(min(room, len(piece.ids)))
            held.append(head)
            room -= len(head.ids)
            if not room:
                yield held
                held, left = [], left - goal


def pack_documents(docs: DataFrame, tokenizer: str, end: int, size: int = 4096) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` in its document, ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Every text is tokenized whole and followed by ``end``, so a NULL or empty text is one id.  NULL
    and repeated ``doc_id`` values are kept, each row being a document of its own.  Columns other
    than ``doc_id`` and ``text`` are ignored; no rows give no rows.  Nothing is shuffled, and a task
    that runs again makes the same sequences as long as its partition holds the same rows.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_ids(tokenizer)

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            for batch in text_slices(batches):
                names = batch.column("doc_id").to_pylist()
                for name, text in zip(names, text_bytes(batch), strict=True):
                    yield name, np.frombuffer(encoder.text(text, end), encoder.dtype)

        def rows() -> Iterator[tuple]:
            first = TaskContext.get().partitionId() << 33
            for sequence, pieces in enumerate(pack_pieces(encoded(), size), first):
                offset = 0
                for p in pieces:
                    yield (p.doc, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.total,
                           sequence, offset)
                    offset += len(p.ids)

        yield from flushed(rows(), PIECE, lambda row: len(row[3]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
