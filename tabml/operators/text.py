"""Text features: lower-case word tokens and hashed term frequencies.

Tokens are built with built-in SQL functions (Unicode lower-casing, split at
Unicode white space, empty pieces dropped), so they stay in the JVM.  Term
frequencies use the stock ``HashingTF`` (MurmurHash3 x86 32-bit, seed 42, on
UTF-8 bytes); its sparse vectors are unpacked to (bucket, count) rows without
ever densifying the 2^18 slots.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space (the (?U) flag widens Java's \s beyond ASCII).
WHITESPACE = r"(?U)\s+"
DEFAULT_BUCKETS = 1 << 18


def tokens(text: str | Column) -> Column:
    """Lower-cased maximal runs of non-white-space characters, in order; NULL text gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(col), WHITESPACE, -1), lambda t: t != F.lit(""))


def tokenize(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per token: key, position (0-based within the text), token."""
    return df.select(key, F.posexplode(tokens(text)).alias("position", "token")).select(
        key, F.col("position").cast("int"), "token")


def sparse_entries(vector_col: str) -> Column:
    """(index, value) pairs of a sparse ML vector column, as an array of structs."""
    fields = F.unwrap_udt(vector_col)
    return F.arrays_zip(fields["indices"].alias("bucket"), fields["values"].alias("n"))


def term_buckets(df: DataFrame, key: str, text: str, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per (key, bucket) holding at least one token: the number of tokens in that bucket."""
    toks = df.select(key, tokens(text).alias("_tokens")).where(F.size("_tokens") > 0)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_buckets).transform(toks)
    pairs = tf.select(key, F.explode(sparse_entries("_tf")).alias("e"))
    return pairs.select(key, F.col("e.bucket").cast("int").alias("bucket"),
                        F.col("e.n").cast("int").alias("n_terms"))
