"""Token ids as flat binary files that training jobs can memory-map.

A shard is three little-endian files: ``.ids`` holds the token ids of its documents back to back
(16-bit unsigned while the vocabulary fits, otherwise 32-bit), ``.offsets`` holds n + 1 64-bit
positions in it, ``.docs`` holds the n document ids.  Shards follow the document order, and the
manifest table gives each shard's position in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.llm.arrow import flushed, open_store, text_bytes, text_slices, to_batch
from tabml.llm.encoding import chunk_ids
from tabml.session import new_path

SHARD = pa.schema([("shard", pa.int64()), ("path", pa.string()), ("width", pa.int32()),
                   ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                      ("ids", pa.binary())])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int) -> DataFrame:
    """Write the texts of ``docs`` as shards in ascending ``doc_id`` order; returns the manifest.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL text is an empty one
    and still gets its ``end`` id; a NULL ``doc_id`` sorts first and is stored as -1; repeated rows
    are written as often as they occur.  No rows give an empty manifest.  ``folder`` must be
    reachable by every executor.  A task that is tried again writes new file names and only the
    files of finished tasks are listed, so a lost executor leaves no half-written shard behind.
    """
    def shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = open_store(folder)
        stem = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        encoder = chunk_ids(tokenizer)
        lengths, names = [0], []
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{stem}.ids") as out:
            for batch in text_slices(batches):
                for text in text_bytes(batch):
                    ids = encoder.text(text, end)
                    out.write(ids)
                    lengths.append(len(ids) // encoder.dtype.itemsize)
                names += batch.column("doc_id").fill_null(-1).to_pylist()
        for suffix, numbers in (("offsets", np.cumsum(lengths)), ("docs", names)):
            with store.open_output_stream(f"{root}/{stem}.{suffix}") as out:
                out.write(np.asarray(numbers, "<i8").tobytes())
        if names:
            yield to_batch([(task.partitionId(), f"{folder}/{stem}", encoder.dtype.itemsize,
                             len(names), sum(lengths))], SHARD)

    spark = docs.sparkSession
    manifest = new_path(spark, "token-manifest")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shard, "shard long, path string, width int, n_docs long, n_tokens long")
     .write.parquet(manifest))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(manifest).withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def map_numbers(path: str, dtype: str) -> np.ndarray:
    """The numbers of one flat file: memory-mapped where the store is local, else read."""
    store, name = open_store(path)
    if store.type_name == "local":
        with pa.memory_map(name) as mapped:
            return np.frombuffer(mapped.read_buffer(), dtype)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.readall(), dtype)


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Documents of the shards in ``manifest``: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit).  Shards are read side by side, one task each."""
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for shard in batch.to_pylist():
                    ids = map_numbers(f"{shard['path']}.ids", f"<u{shard['width']}")
                    offsets = map_numbers(f"{shard['path']}.offsets", "<i8").tolist()
                    names = map_numbers(f"{shard['path']}.docs", "<i8").tolist()
                    for name, a, b in zip(names, offsets, offsets[1:], strict=False):
                        yield name, shard["base"] + a, b - a, ids[a:b].astype("<u4").tobytes()
        yield from flushed(rows(), DOCUMENT, lambda row: len(row[3]))

    shards = max(1, manifest.count())
    return manifest.repartition(shards, "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")
