"""Rule-based quality filter that takes a document's host into account.

Some rules reject a document outright.  The softer ones also hit a few good documents, so a single
hit counts only on hosts where hits are more common than elsewhere.  A host's rate is shrunk towards the corpus by a beta
prior fitted to all hosts, so that hosts with few documents are not judged on chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.llm.arrow import text_bytes, text_slices
from tabml.llm.hashing import WHITE_SPACE, long_word_hashes, mix, run_hashes
from tabml.llm.tables import stored

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SLICE = 1 << 20

# Soft rules, as SQL over the measures: markup or tables, repeated lines, unusual word lengths.
SOFT_RULES = {
    "many_symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
# From this multiple of the corpus's failure rate on, a host's documents must pass every soft rule.
HOST_LIMIT = 1.5


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of each text; see ``quality_table``."""
    hashes, first = long_word_hashes(texts)
    triples = run_hashes(hashes, 3)
    begin = np.arange(len(triples))
    owner = np.searchsorted(first, begin, "right") - 1
    begin = begin[begin + 3 <= first[owner + 1]]
    # A three-word window counts as repeated only within its own text.
    _, which, counts = np.unique(mix(triples[begin], owner[begin].astype(np.uint64)),
                                 return_inverse=True, return_counts=True)
    again = begin[counts[which] > 1]
    repeated = np.zeros(len(hashes) + 1, np.int64)
    for k in range(3):
        repeated[again + k + 1] = 1
    repeated = np.cumsum(repeated)
    lines = [[line for line in text.split(b"\n") if line and not line.isspace()] for text in texts]
    return {
        "n_words": np.diff(first),
        "word_chars": np.array([len(t.translate(None, WHITE_SPACE).decode()) for t in texts]),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts]),
        "n_lines": np.array([len(x) for x in lines]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": repeated[first[1:]] - repeated[first[:-1]],
    }


def quality_table(docs: DataFrame, host: str = "source", soft_rules: dict[str, str] | None = None,
                  host_limit: float = HOST_LIMIT) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures and the verdict.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``), ``n_lines`` and
    ``n_dup_lines`` (lines with a word, and those equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows that the text holds twice or more), ``base_failed`` (under 50 words, or over
    half of them repeated), ``soft_failures``, ``host_rate`` and ``kept``.

    A document is kept if it passes the base rules and either passes all soft rules, or fails just one
    on a host whose rate is below ``host_limit`` times the rate of all documents.  NULL and empty texts fail.  Documents with a NULL
    host form one host.  A column named ``quality`` is replaced; all others are passed on.
    """
    docs = docs.drop("quality")
    fields = ", ".join(f"{name}: bigint" for name in MEASURES)

    def add_measures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE):
            found = measure(text_bytes(batch))
            struct = pa.StructArray.from_arrays([pa.array(found[m], pa.int64()) for m in MEASURES], names=list(MEASURES))
            yield pa.record_batch([*batch.columns, struct], names=[*batch.schema.names, "quality"])

    schema = T.StructType([*docs.schema.fields, T.StructField("quality", T._parse_datatype_string(f"struct<{fields}>"))])
    measured = docs.mapInArrow(add_measures, schema)
    base = F.expr("quality.n_words < 50 OR 100 * quality.n_repeat_words > 50 * quality.n_words")
    soft = sum((F.when(F.expr(_qualified(rule)), 1).otherwise(0)
                for rule in (SOFT_RULES if soft_rules is None else soft_rules).values()), F.lit(0))
    judged = stored(measured.withColumn("quality", F.struct(
        "quality.*", base.alias("base_failed"), soft.alias("soft_failures"))), "measured-documents")

    rates = host_rates(judged.select(F.col(host).alias("host"), (
        F.col("quality.base_failed") | (F.col("quality.soft_failures") > 0)).alias("failed")))
    joined = judged.select(F.struct("*").alias("row")).join(
        rates.select("host", "rate"), F.col(f"row.{host}").eqNullSafe(F.col("host")), "left")
    corpus_rate = rates.agg(F.try_divide(F.sum("failures"), F.sum("n"))).first()[0] or 0.0
    allowed = F.when(F.col("rate") < host_limit * corpus_rate, 1).otherwise(0)
    kept = ~F.col("row.quality.base_failed") & (F.col("row.quality.soft_failures") <= allowed)
    quality = F.struct("row.quality.*", F.col("rate").alias("host_rate"), kept.alias("kept"))
    return joined.select(F.col("row").withField("quality", quality).alias("row")).select("row.*")


def _qualified(rule: str) -> str:
    for name in MEASURES:
        rule = rule.replace(name, f"quality.{name}")
    return rule


def host_rates(outcomes: DataFrame) -> DataFrame:
    """``host``, ``n``, ``failures`` and ``rate`` from rows of ``host`` and ``failed``.

    The beta prior has the mean of all hosts' rates, and the spread that is left of them after taking
    off what chance explains.  Only these two numbers reach the driver.
    """
    hosts = stored(outcomes.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures")), "host-failures")
    raw = F.col("failures") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(raw), F.var_pop(raw), F.avg(1 / F.col("n"))).first()
    if mean is None:
        return hosts.withColumn("rate", F.lit(None).cast("double"))
    noise = mean * (1 - mean)
    excess = max(spread - noise * chance, 1e-6)
    weight = max(noise / excess - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("n") + weight))
