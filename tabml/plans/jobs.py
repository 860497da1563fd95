"""Tool-job jobs: how long do tools stay out ("Tool Days"), from the typed table or the raw export.

Usable typed rows have a label, all of c1-c5 and x1-x4 (not NaN).  The split
is keyed on ``job_ref`` (80/20), vocabularies are fitted on all usable rows
before the split, and every model is compared by the relative error (see
:mod:`tabml.operators.metrics`).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators import metrics, prepare, profile, regression, split, text, vocab
from tabml.operators.encode import encode_frame, features_array, index_col, index_stages
from tabml.operators.layout import cache_for_training
from tabml.operators.timeline import add_running
from tabml.session import new_path
from tabml.sources import job_export, sinks
from tabml.sources.tables import JOB_CATEGORIES, JOB_COLUMNS, JOB_NUMERICS, job_lines, job_records

LABEL = "tool_days"
KEY = "job_ref"
TRAIN_FRACTION = 0.8
PREVIEW_ROWS = 20
MIN_TREE_BINS = 120
GBT_ONE_HOT_BINS = 32
RIDGE_REG = 0.01
VECTOR_MAX_CATEGORIES = 1550
SEED = regression.DEFAULT_SEED
# What the models need of a job; the remarks alone can be several KB.
MODEL_COLUMNS = [KEY, LABEL, *JOB_CATEGORIES, *JOB_NUMERICS]


# ---------------------------------------------------------------- typed job table

def usable_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed job rows with a label, c1-c5 and x1-x4 (not NaN): the rows every tool-days model uses."""
    return prepare.usable_jobs(job_records(spark, data_dir), LABEL, JOB_CATEGORIES, JOB_NUMERICS)


def preview_job_records(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A few job rows for a quick look, in no defined order."""
    return job_records(spark, data_dir).limit(n)


def job_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed job row with its keyed side and the hash value u it came from."""
    sided = split.keyed_split(job_records(spark, data_dir), KEY, TRAIN_FRACTION)
    return sided.select(KEY, "side", "u")


def job_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows, distinct jobs and zero labels on each side of the keyed split."""
    return split.split_counts(usable_job_rows(spark, data_dir), KEY, LABEL, TRAIN_FRACTION)


def job_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered vocabulary of c1-c5 over all usable rows."""
    return vocab.category_vocabulary(usable_job_rows(spark, data_dir), JOB_CATEGORIES)


def merge_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of the c1-c5 categories with the one to use for it, so that encodings stay small."""
    return vocab.merge_spellings(vocab.category_counts(job_records(spark, data_dir), JOB_CATEGORIES))


def job_duration_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job counts and tool days by district, shift and job type, with all subtotals and the grand total.

    Spellings of a category are merged.  Jobs are added up per combination before subtotals are formed.
    """
    names = {"district": "c1", "shift": "c2", "job_type": "c3"}
    once = job_records(spark, data_dir).select(KEY, LABEL, *names.values()).dropDuplicates([KEY])
    sums = once.groupBy(*names.values()).agg(F.count("*").alias("n_jobs"), F.count(LABEL).alias("n_done"), F.sum(LABEL).alias("total_days"))
    spellings = merge_category_spellings(spark, data_dir)
    for name, column in names.items():
        merged = spellings.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("merged_value").alias(name))
        sums = sums.join(merged, column, "left")
    cube = sums.cube(*names).agg(*((F.grouping(name) == 0).alias(f"by_{name}") for name in names),
                                 *(F.sum(c).alias(c) for c in ("n_jobs", "n_done", "total_days")))
    return cube.withColumn("mean_days", F.try_divide("total_days", "n_done"))


def concurrent_jobs_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs under way at each site on each day, both end days included; open jobs last through the latest day.

    A job adds one on its first day and takes it off on the day after its last.  Running totals over these
    changes, of which a site has two a day at most, give the counts.
    """
    def day(column: str):
        return F.when(F.rlike(column, F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.try_to_date(column, "yyyy-MM-dd")).alias(column)

    dated = job_records(spark, data_dir).select(KEY, "site_code", day("start_date"), day("end_date"))
    latest = dated.agg(F.max(F.greatest("start_date", "end_date"))).first()[0]
    jobs = dated.dropDuplicates([KEY]).withColumn("end_date", F.coalesce("end_date", F.lit(latest))).where(
        "site_code IS NOT NULL AND start_date <= end_date")
    changes = jobs.select("site_code", F.col("start_date").alias("day"), F.lit(1).alias("change")).unionByName(
        jobs.select("site_code", F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change")))
    in_order = Window.partitionBy("site_code").orderBy("day")
    counts = changes.groupBy("site_code", "day").agg(F.sum("change").alias("change")).select(
        "site_code", F.sum("change").over(in_order).alias("n_jobs"), "day", F.lead("day").over(in_order).alias("next"))
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    return counts.where("n_jobs > 0").select("site_code", days, "n_jobs")


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of c1-c5 over all rows, NULL counted as a value."""
    return profile.category_cardinality(job_records(spark, data_dir), JOB_CATEGORIES)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate distinct counts of c1-c5."""
    return profile.approx_category_cardinality(job_records(spark, data_dir), JOB_CATEGORIES)


def numeric_bin_edges(spark: SparkSession, data_dir: str, bins: int = MIN_TREE_BINS) -> DataFrame:
    """Approximate quantile cut points of x1-x4 over usable rows, ``bins`` bins each."""
    return profile.quantile_edges(usable_job_rows(spark, data_dir), JOB_NUMERICS, bins)


def _job_labels(usable: DataFrame) -> dict[str, list[str]]:
    return vocab.fit_labels(usable, JOB_CATEGORIES)


def _encoded_jobs(usable: DataFrame, encoding: str) -> DataFrame:
    labels = _job_labels(usable)
    out = encode_frame(usable, labels, JOB_CATEGORIES, JOB_NUMERICS, [encoding])
    return out.select(KEY, LABEL, features_array(f"f_{encoding}", out, "features"))


def encode_jobs_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows as one-hot c1-c5 blocks (last category dropped) followed by x1-x4."""
    return _encoded_jobs(usable_job_rows(spark, data_dir), "one_hot")


def encode_jobs_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows as the five category indices (categorical, with arities) followed by x1-x4."""
    return _encoded_jobs(usable_job_rows(spark, data_dir), "index")


def vector_index_jobs(spark: SparkSession, data_dir: str,
                      max_categories: int = VECTOR_MAX_CATEGORIES) -> DataFrame:
    """Category numbering of the low-cardinality slots of the indexed job vectors."""
    usable = usable_job_rows(spark, data_dir)
    encoded = encode_frame(usable, _job_labels(usable), JOB_CATEGORIES, JOB_NUMERICS, ["index"])
    return profile.vector_category_map(encoded, "f_index", max_categories)


def export_encoded_jobs_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the one-hot encoded jobs as CSV (vectors as JSON arrays) and read the folder back."""
    path = path or new_path(spark, "encoded_jobs_csv")
    sinks.write_csv(encode_jobs_one_hot(spark, data_dir), path)
    return sinks.read_csv(spark, path, "job_ref string, tool_days int, features string")


# ---------------------------------------------------------------- baselines and linear models

def _baseline_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = usable_job_rows(spark, data_dir)
    train, test = split.train_test(usable, KEY, TRAIN_FRACTION)
    means = train.groupBy("c3").agg(F.avg(F.col(LABEL).cast("double")).alias("p"))
    # There are only a few job types, so test rows are counted by type and label before the join:
    # no task then gets all rows of a type.
    counts = test.groupBy("c3", F.col(LABEL).cast("double").alias("y")).agg(F.count("*").alias("n"))
    return counts.join(means, "c3", "inner").select("y", "p", "n")


def baseline_error_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative error, divided by the label, of predicting each test job by its job type's training mean."""
    return metrics.relative_error(_baseline_scored(spark, data_dir), "y", "p", "label", weight="n")


def baseline_error_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`baseline_error_by_label`, divided by the prediction."""
    return metrics.relative_error(_baseline_scored(spark, data_dir), "y", "p", "prediction", weight="n")


def _train_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = usable_job_rows(spark, data_dir)
    train, _ = split.train_test(usable, KEY, TRAIN_FRACTION)
    return VectorAssembler(inputCols=JOB_NUMERICS, outputCol="x").transform(train).select(
        "x", F.col(LABEL).cast("double").alias("y"))


def _weights_frame(spark: SparkSession, weights, extra: dict | None = None) -> DataFrame:
    rows = [(t, float(w)) + tuple(extra.values() if extra else ()) for t, w in zip(JOB_NUMERICS, weights)]
    schema = "term string, weight double" + "".join(f", {k} int" for k in (extra or {}))
    return spark.createDataFrame(rows, schema)


def least_squares_job_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept least-squares weights of tool days on x1-x4 over the training side."""
    model = regression.least_squares(_train_vectors(spark, data_dir), "x", "y")
    return _weights_frame(spark, model.coefficients.toArray())


def ridge_job_model(spark: SparkSession, data_dir: str, reg: float = RIDGE_REG) -> DataFrame:
    """No-intercept ridge weights of tool days on x1-x4 over the training side."""
    usable = usable_job_rows(spark, data_dir)
    train, _ = split.train_test(usable, KEY, TRAIN_FRACTION)
    return _weights_frame(spark, regression.ridge(train, JOB_NUMERICS, LABEL, reg))


def _descent_on_records(spark: SparkSession, data_dir: str) -> regression.DescentResult:
    usable = usable_job_rows(spark, data_dir)
    train, _ = split.train_test(usable, KEY, TRAIN_FRACTION)
    return regression.gradient_descent(train, JOB_NUMERICS, LABEL)


def linear_gd_job_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights after the fixed-step gradient descent, and the number of steps taken."""
    result = _descent_on_records(spark, data_dir)
    return _weights_frame(spark, result.weights, {"steps": result.steps})


def linear_gd_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and the size of their change after every descent step."""
    result = _descent_on_records(spark, data_dir)
    rows = [(t, *[float(v) for v in w], float(change)) for t, w, change in result.trace]
    return spark.createDataFrame(
        rows, "step int, w1 double, w2 double, w3 double, w4 double, change double")


# ---------------------------------------------------------------- tree models on the typed table

def _fit_forest_pipeline(train: DataFrame, labels: dict[str, list[str]]) -> PipelineModel:
    stages = index_stages(labels, JOB_CATEGORIES, JOB_NUMERICS)
    arity = max(len(v) for v in labels.values())
    rf = regression.forest("features", LABEL, max(MIN_TREE_BINS, arity), seed=SEED)
    return Pipeline(stages=stages + [rf]).fit(train)


def _jobs_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rows that a model can score: c1-c5 and x1-x4 are there, the label may be missing."""
    records = job_records(spark, data_dir).withColumn("_any", F.lit(1))
    return prepare.usable_jobs(records, "_any", JOB_CATEGORIES, JOB_NUMERICS).select(*MODEL_COLUMNS, "status")


def score_open_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tool days of open jobs (no label yet), from a forest trained on all labelled jobs."""
    candidates = _jobs_with_features(spark, data_dir)
    labels = _job_labels(candidates)
    train = cache_for_training(candidates.where(F.col(LABEL).isNotNull()))
    try:
        model = _fit_forest_pipeline(train, labels)
    finally:
        train.unpersist()
    scored = model.transform(candidates.where(F.col(LABEL).isNull()))
    return scored.select(KEY, "status", F.col("prediction").alias("predicted_days"))


def tool_days_ranges(spark: SparkSession, data_dir: str, share: float = 0.9) -> DataFrame:
    """A range of tool days for each test-side and open job that holds its true duration in ``share`` of cases.

    A forest trains on two folds of the training side.  How far it is off on the third fold, separately for jobs
    of short to long predicted duration, gives the width to both sides of a prediction.
    """
    candidates = _jobs_with_features(spark, data_dir)
    is_open = F.col(LABEL).isNull()
    closed_train, closed_test = split.train_test(candidates.where(~is_open), KEY, TRAIN_FRACTION)
    folds = split.assign_folds(closed_train, KEY)
    train = cache_for_training(folds.where("fold > 0"))
    try:
        model = _fit_forest_pipeline(train, _job_labels(candidates))
    finally:
        train.unpersist()
    seen = model.transform(folds.where("fold = 0")).select("prediction", (F.col(LABEL) - F.col("prediction")).alias("error"))
    edges = seen.approxQuantile("prediction", [0.25, 0.5, 0.75], 0.001)
    tier = sum(((F.col("prediction") >= edge).cast("int") for edge in edges), F.lit(0)).alias("tier")
    tail = (1 - share) / 2
    widths = seen.groupBy(tier).agg(F.percentile_approx("error", [tail, 1 - tail], 10_000).alias("errors"))
    scored = model.transform(closed_test.unionByName(candidates.where(is_open))).select(KEY, LABEL, "prediction", tier)
    # One row for each tier.
    return scored.join(F.broadcast(widths), "tier").select(
        KEY, LABEL, (F.col("prediction") + F.col("errors")[0]).alias("low_days"),
        (F.col("prediction") + F.col("errors")[1]).alias("high_days"))


def save_and_reload_job_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the forest with its encoding, save it, load it back and score the test side with both."""
    usable = usable_job_rows(spark, data_dir).select(*MODEL_COLUMNS)
    labels = _job_labels(usable)
    train, test = split.train_test(usable, KEY, TRAIN_FRACTION)
    train = cache_for_training(train)
    try:
        model = _fit_forest_pipeline(train, labels)
    finally:
        train.unpersist()
    path = path or new_path(spark, "job_forest_model")
    sinks.save_model(model, path)
    reloaded = sinks.load_model(path)
    first = model.transform(test).withColumnRenamed("prediction", "_original")
    first = first.drop("features", *[index_col(c) for c in JOB_CATEGORIES])
    both = reloaded.transform(first)
    return both.select(KEY, F.col("_original").alias("prediction"),
                       F.col("prediction").alias("reloaded_prediction"))


def job_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, forest and both boosted encodings on the keyed split, by both relative errors."""
    usable = usable_job_rows(spark, data_dir)
    labels = _job_labels(usable)
    arity = max(len(v) for v in labels.values())
    enc = encode_frame(usable, labels, JOB_CATEGORIES, JOB_NUMERICS, ["index", "one_hot"])
    encoded = split.keyed_split(enc, KEY, TRAIN_FRACTION).select(
        KEY, F.col(LABEL).cast("double").alias("y"), "side", "f_index", "f_one_hot", *JOB_NUMERICS)
    encoded = cache_for_training(encoded)
    try:
        train = encoded.where(F.col("side") == "train")
        test = encoded.where(F.col("side") == "test")
        lin = regression.least_squares(
            VectorAssembler(inputCols=JOB_NUMERICS, outputCol="x").transform(train), "x", "y")
        bins = max(MIN_TREE_BINS, arity)
        trees = {
            "forest": regression.forest("f_index", "y", bins, seed=SEED, prediction_col="p_forest"),
            "gbt_one_hot": regression.boosted_trees("f_one_hot", "y", GBT_ONE_HOT_BINS, seed=SEED,
                                                    prediction_col="p_gbt_one_hot"),
            "gbt_indexed": regression.boosted_trees("f_index", "y", bins, seed=SEED,
                                                    prediction_col="p_gbt_indexed"),
        }
        scored = test.withColumn("p_linear", regression.linear_prediction(lin.coefficients.toArray(),
                                                                          JOB_NUMERICS))
        for estimator in trees.values():
            scored = estimator.fit(train).transform(scored)
        n_train = train.count()
        names = ["linear", "forest", "gbt_one_hot", "gbt_indexed"]
        # Every model's errors in one pass over the test side.
        r = metrics.relative_errors_of(scored, "y", {n: f"p_{n}" for n in names}).first()
        rows = [(n, n_train, r["n_test"], r[f"{n}_by_label"], r[f"{n}_by_prediction"]) for n in names]
    finally:
        encoded.unpersist()
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, "
                                       "error_by_label double, error_by_prediction double")


# ---------------------------------------------------------------- text of the remarks

def tokenize_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every job's remarks, with their positions."""
    return text.tokenize(job_records(spark, data_dir), KEY, "remarks")


def hashing_tf_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts of each job's remark tokens (2^18 buckets), each job counted once."""
    jobs = job_records(spark, data_dir).select(KEY, "remarks").dropDuplicates([KEY])
    return text.term_buckets(jobs, KEY, "remarks")


# ---------------------------------------------------------------- the raw export

def parse_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the export, named by its header; unparsable numbers are NULL."""
    return job_export.parse_job_lines(job_lines(spark, data_dir))


def job_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's schema, one row per header field: names from the header, types by position."""
    return job_export.job_export_schema(job_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's lines without any copy of the header, repeated and blank lines kept."""
    return job_export.drop_header_lines(job_lines(spark, data_dir))


def split_job_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-header export line split at every comma, with its field count."""
    return job_export.split_job_fields(job_lines(spark, data_dir))


def validate_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of export lines that do not become fully typed job rows, with the reason."""
    return job_export.validate_job_lines(job_lines(spark, data_dir))


def _export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_export.as_job_records(parse_job_lines(spark, data_dir), JOB_COLUMNS)


def union_job_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records and parsed export rows in one table, every duplicate kept, tagged by source."""
    records = job_records(spark, data_dir).select(*JOB_COLUMNS)
    export = _export_records(spark, data_dir)
    return (records.select(F.lit("records").alias("source"), *JOB_COLUMNS)
            .unionByName(export.select(F.lit("export").alias("source"), *JOB_COLUMNS)))


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the export's values of each column are from those of the job table, from 0 (alike) to 1.

    Categories are compared by the shares of their values (total variation), numbers by the shares of values up
    to any point (Kolmogorov-Smirnov).  Both start from counts per value.
    """
    both = union_job_sources(spark, data_dir)
    is_record = F.col("source") == "records"
    sides = [F.count_if(is_record).alias("records"), F.count_if(~is_record).alias("export")]
    totals = [F.sum("records").alias("n_records"), F.sum("export").alias("n_export")]
    gap = F.abs(F.try_divide("records", "n_records") - F.try_divide("export", "n_export"))

    texts = both.unpivot("source", JOB_CATEGORIES, "column_name", "value").where("value != ''").groupBy("column_name", "value").agg(*sides)
    columns = [F.col(c).cast("double").alias(c) for c in (*JOB_NUMERICS, LABEL)]
    numbers = (both.select("source", *columns).unpivot("source", [*JOB_NUMERICS, LABEL], "column_name", "value")
               .where("value IS NOT NULL AND NOT isnan(value)").groupBy("column_name", "value").agg(*sides))
    # Running counts are kept in slices of a thousandth of a column's range.
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))
    steps = numbers.groupBy("column_name").agg(
        *totals, F.coalesce(F.nullif(F.max(finite) - F.min(finite), F.lit(0.0)) / 1000, F.lit(1.0)).alias("step"))
    running = add_running(numbers.join(F.broadcast(steps), "column_name"), "column_name", "value", F.col("step"),
                          {"records_up_to": ("sum", "records"), "export_up_to": ("sum", "export")})
    up_to = running.select("column_name", "n_records", "n_export", F.col("records_up_to").alias("records"), F.col("export_up_to").alias("export"))
    shares = texts.join(F.broadcast(texts.groupBy("column_name").agg(*totals)), "column_name")
    found = (shares.groupBy("column_name", "n_records", "n_export").agg((F.sum(gap) / 2).alias("distance"))
             .unionByName(up_to.groupBy("column_name", "n_records", "n_export").agg(F.max(gap).alias("distance"))))
    # Columns without any value have a row too.
    names = spark.createDataFrame([(c,) for c in (*JOB_CATEGORIES, *JOB_NUMERICS, LABEL)], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["n_records", "n_export"])


def append_new_export_jobs(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Append the export's rows that the job table does not hold yet; returns them with their lines.

    Without ``table_path`` the job table is a copy of ``job_records`` in a new folder.
    """
    if table_path is None:
        table_path = new_path(spark, "job_table")
        job_records(spark, data_dir).select(*JOB_COLUMNS).write.parquet(table_path)
    return append_new_jobs(job_lines(spark, data_dir), table_path)


def append_new_jobs(lines: DataFrame, table_path: str) -> DataFrame:
    """Append to the table at ``table_path`` the parsed rows of ``lines`` that equal none of its rows.

    A row counts as held only if all 18 columns are equal, NULL being equal to NULL.  The new rows are
    written to a folder of their own first, so that what is appended and what is returned agree.
    """
    spark = lines.sparkSession
    parsed = job_export.parse_job_lines(lines)
    places = ["file_name", "line_no"]
    rows = parsed.toDF(*places, *JOB_COLUMNS)
    new_rows = new_path(spark, "new_jobs")
    prepare.subtract_rows(rows, spark.read.parquet(table_path), JOB_COLUMNS).write.parquet(new_rows)
    found = spark.read.parquet(new_rows)
    found.select(*JOB_COLUMNS).write.mode("append").parquet(table_path)
    return found


def shared_job_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """c1-c5 vocabularies over records and export together, with each source's counts."""
    both = union_job_sources(spark, data_dir).select("source", *JOB_CATEGORIES)
    long = both.unpivot(["source"], JOB_CATEGORIES, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(
        F.count(F.when(F.col("source") == "records", True)).alias("n_records"),
        F.count(F.when(F.col("source") == "export", True)).alias("n_export"))
    ranked = vocab.rank_by_frequency(counts.withColumn("_n", F.col("n_records") + F.col("n_export")), "_n")
    return ranked.select("column_name", "value", "n_records", "n_export", "idx")


def index_export_with_records_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the export's c1-c5 with vocabularies fitted on the typed records; unseen values get k."""
    outputs = [index_col(c) for c in JOB_CATEGORIES]
    rows = parse_job_lines(spark, data_dir).select("file_name", "line_no", *JOB_CATEGORIES)
    return vocab.index_by_vocabulary(rows, job_category_index(spark, data_dir), JOB_CATEGORIES, outputs).select(
        "file_name", "line_no", *outputs)


def export_training_rows(lines: DataFrame) -> DataFrame:
    """Parsed export rows with Tool Days and x1-x4, under the typed table's names."""
    parsed = job_export.rows_with_numbers(lines, job_export.MODEL_POSITIONS)
    return job_export.as_job_records(parsed, JOB_COLUMNS)


def job_export_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values and the largest value count of c1-c5 in the parsed export's training rows."""
    return profile.value_spread(export_training_rows(job_lines(spark, data_dir)), JOB_CATEGORIES)


def tool_days_linear_job(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Export to hold-out error of the fixed-step linear model (error divided by the label).

    The lines kept out of training are written, with their reasons, to
    ``quarantine_path`` (a new folder under the shared folder by default).
    """
    return linear_job(job_lines(spark, data_dir), quarantine_path or new_path(spark, "job_quarantine"))


def linear_job(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Hold-out error of the fixed-step, no-intercept linear model of Tool Days on x1-x4.

    ``lines`` is a line table of the export (see :func:`tabml.sources.lines.read_lines`).
    Lines with unparsable values are kept out of training; with
    ``quarantine_path`` they are also written there with their reasons.
    """
    header = job_export.header_line(lines)
    if quarantine_path:
        job_export.validate_job_lines(lines, header).write.mode("errorifexists").parquet(quarantine_path)
    parsed = job_export.rows_with_numbers(lines, job_export.MODEL_POSITIONS, header)
    rows = job_export.as_job_records(parsed, JOB_COLUMNS).select(KEY, LABEL, *JOB_NUMERICS)
    train, test = split.train_test(rows, KEY, TRAIN_FRACTION)
    m = regression.moments(train, JOB_NUMERICS, LABEL)
    result = regression.descend(m)
    scored = test.select(F.col(LABEL).cast("double").alias("y"),
                         regression.linear_prediction(result.weights, JOB_NUMERICS).alias("p"))
    err = metrics.relative_error(scored, "y", "p", "label")
    return err.select(F.lit(m.n).cast("bigint").alias("n_train"), "n_test",
                      F.lit(result.steps).cast("int").alias("steps"), "relative_error")


def _export_encoded(rows: DataFrame, encodings: list[str]) -> tuple[DataFrame, int]:
    """Encoded, split export rows and the largest arity; vocabularies cover all rows before the split."""
    labels = _job_labels(rows)
    arity = max(len(v) for v in labels.values())
    encoded = encode_frame(rows, labels, JOB_CATEGORIES, JOB_NUMERICS, encodings)
    keep = [KEY, F.col(LABEL).cast("double").alias("y"), "side", "f_index"]
    if "one_hot" in encodings:
        keep.append("f_one_hot")
    return split.keyed_split(encoded, KEY, TRAIN_FRACTION).select(*keep), arity


def tool_days_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export to hold-out error (divided by the prediction) of a 10-tree forest on indexed c1-c5 and x1-x4."""
    return forest_job(job_lines(spark, data_dir))


def forest_job(lines: DataFrame) -> DataFrame:
    """Hold-out error, divided by the prediction, of a regression forest of Tool Days on an export's lines."""
    spark = lines.sparkSession
    # Parsed once and kept: the vocabularies, the forest and the evaluation all read it.
    rows = cache_for_training(export_training_rows(lines).select(*MODEL_COLUMNS))
    try:
        encoded, arity = _export_encoded(rows, ["index"])
        train = encoded.where(F.col("side") == "train")
        test = encoded.where(F.col("side") == "test")
        model = regression.forest("f_index", "y", max(MIN_TREE_BINS, arity), seed=SEED).fit(train)
        n_train = train.count()
        err = metrics.relative_error(model.transform(test), "y", "prediction", "prediction").first()
    finally:
        rows.unpersist()
    return spark.createDataFrame([(n_train, err["n_test"], err["relative_error"])],
                                 "n_train bigint, n_test bigint, relative_error double")


def tool_days_encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same 3-round booster on one-hot and on indexed c1-c5, one shared split; hold-out errors."""
    return encoding_comparison(job_lines(spark, data_dir))


def encoding_comparison(lines: DataFrame) -> DataFrame:
    """Boosted trees under one-hot and index encodings of an export's lines, with one split."""
    spark = lines.sparkSession
    parsed = cache_for_training(export_training_rows(lines).select(*MODEL_COLUMNS))
    try:
        spread = profile.value_spread(parsed, JOB_CATEGORIES).collect()
        distinct = {r["column_name"]: r["distinct_values"] for r in spread}
        encoded, arity = _export_encoded(parsed, ["index", "one_hot"])
        train = encoded.where(F.col("side") == "train")
        test = encoded.where(F.col("side") == "test")
        n_train = train.count()
        settings = [("one_hot", "f_one_hot", GBT_ONE_HOT_BINS,
                     sum(distinct[c] - 1 for c in JOB_CATEGORIES) + len(JOB_NUMERICS)),
                    ("indexed", "f_index", max(MIN_TREE_BINS, arity), len(JOB_CATEGORIES) + len(JOB_NUMERICS))]
        scored = test
        for name, col, bins, n_features in settings:
            model = regression.boosted_trees(col, "y", bins, seed=SEED, prediction_col=f"p_{name}").fit(train)
            if model.numFeatures != n_features:
                raise ValueError(f"{name}: {model.numFeatures} features, expected {n_features}")
            scored = model.transform(scored)
        # Both encodings measured in one pass over the test side.
        err = metrics.relative_errors_of(scored, "y", {name: f"p_{name}" for name, *_ in settings}).first()
        rows = [(name, n_features, n_train, err["n_test"], err[f"{name}_by_prediction"])
                for name, _, _, n_features in settings]
    finally:
        parsed.unpersist()
    return spark.createDataFrame(rows, "encoding string, n_features int, n_train bigint, "
                                       "n_test bigint, relative_error double")
