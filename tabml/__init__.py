"""tabml: supervised learning on large tables with Spark DataFrames and ``pyspark.ml``.

The package loads and cleans delimited exports, derives labels, encodes
categories, makes repeatable keyed splits, trains linear and tree models,
tunes them by cross-validation, and evaluates and exports predictions.  Every
step is a DataFrame transformation or a stock ``pyspark.ml`` estimator, so the
rows stay on the executors; only headers, vocabularies, model parameters and
metrics ever reach the driver.

Subpackages:

* ``tabml.sources``   -- readers for the raw CSV line tables and typed tables, and the sinks.
* ``tabml.functions`` -- column expressions (keyed hashing, truncation, relative error).
* ``tabml.operators`` -- preparation, splitting, vocabularies, encoding, models, metrics.
* ``tabml.plans``     -- end-to-end jobs built from the operators.
* ``tabml.streaming`` -- Structured Streaming versions of ingest, labelling and scoring.
"""

__version__ = "0.1.0"
