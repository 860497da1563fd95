"""The operators applied to whole tables of a data folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.bpe import encode_and_decode
from tabml.llm.clustering import cluster_vectors
from tabml.llm.licenses import license_scan
from tabml.llm.near_dups import near_duplicates
from tabml.llm.neighbours import nearest_neighbours
from tabml.llm.packing import pack_documents
from tabml.llm.quality import quality_table
from tabml.llm.substring_dups import drop_repeated_passages
from tabml.llm.suffix_dups import drop_repeated_bytes
from tabml.llm.token_files import read_token_files, write_token_files
from tabml.llm.url_filter import judge_urls
from tabml.session import new_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in training sequences of 4096 ids, with a checksum per piece."""
    pieces = pack_documents(documents(spark, data_dir), vocabulary(WORD_BPE), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat token files, read them back, and tell each document's place."""
    manifest = write_token_files(documents(spark, data_dir), vocabulary(WORD_BPE),
                                 new_path(spark, "token-files"), END_ID)
    return read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def drop_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 50 words that an earlier document holds."""
    return drop_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur twice in the corpus."""
    return drop_repeated_bytes(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether it and its host are good enough to keep it."""
    texts = documents(spark, data_dir).select("doc_id", "text", "source")
    return quality_table(texts).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.host_rate")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in each document."""
    return license_scan(documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents, by 4-word shingles and a similarity of 0.8."""
    return near_duplicates(documents(spark, data_dir))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")


def round_trip_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's BPE ids and of the text decoded from them."""
    coded = encode_and_decode(documents(spark, data_dir), vocabulary(BYTE_BPE))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster of 40, after five rounds of k-means on whole numbers."""
    members = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return members.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                          F.sha2(centroid, 256).alias("centroid_sha256"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by rules for hosts or by the characters of the URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)
