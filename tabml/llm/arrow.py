"""Small helpers for functions that receive and return Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs

# A task hands rows back to Spark once they hold about this many bytes.
FLUSH_BYTES = 4 << 20
# Long batches are worked on in slices of about this many bytes of text.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text; NULL counts as empty."""
    values = batch.column(column).cast(pa.binary()).to_pylist()
    return [b"" if v is None else v for v in values]


def flushed(rows: Iterable[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    """Collect ``rows`` into batches of about ``FLUSH_BYTES``; ``size_of(row)`` is a row's bytes."""
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += 64 + size_of(row)
        if weight >= FLUSH_BYTES:
            yield to_batch(held, schema)
            held, weight = [], 0
    if held:
        yield to_batch(held, schema)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                           schema=schema)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system behind ``uri`` and the path in it; a plain path is a local one."""
    return pafs.FileSystem.from_uri(uri)
