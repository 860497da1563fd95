"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it left, and its result is written as Parquet in the
shared folder before the next one starts, so that a run can lose executors at any time.

NULL, empty and very short texts fail the quality rules.  Of repeated rows one stays.  No documents give no
sequences.  Columns other than ``doc_id``, ``text``, ``source`` and ``n_chars`` are passed on up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.near_dups import without_near_duplicates
from tabml.llm.packing import pack_documents
from tabml.llm.quality import quality_table
from tabml.llm.queries import END_ID, WORD_BPE, documents, vocabulary
from tabml.llm.suffix_dups import without_later_copies
from tabml.llm.tables import discard, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, given how their source does."""
    return quality_table(docs).where("quality.kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles, similarity 0.8."""
    return without_near_duplicates(docs, width=5, percent=80)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and strings of 400 bytes that an earlier document holds out of the texts."""
    cut = without_later_copies(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the texts, laid out in sequences of 4096."""
    return pack_documents(docs, vocabulary(WORD_BPE), END_ID)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = before = documents(spark, data_dir)
    for number, (name, stage) in enumerate(STAGES):
        docs, before = stored(stage(spark, docs, data_dir), f"corpus-{name}"), docs
        if number:
            discard(before)
    return docs
