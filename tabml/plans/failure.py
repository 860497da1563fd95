"""Failure jobs: which sub-component of a unit fails within 24 hours of a reading?

Readings of failed units under three selected components, taken no later than
the failure, are labelled with the component when the failure comes within
the horizon and ``all_good`` otherwise.  The split is keyed on ``record_id``
(90/10), folds on a differently salted hash of it, and vocabularies cover all
labelled rows before the split.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import keyed_bucket, trunc_seconds
from tabml.operators import classification as clf
from tabml.operators import metrics, prepare, profile, split, vocab
from tabml.operators.encode import features_array, require_rows_for_categories, vector_indexer
from tabml.operators.layout import cache_for_training, forest_partitions
from tabml.operators.timeline import add_running
from tabml.session import new_path, path_exists
from tabml.sources import reading_export, sinks
from tabml.sources.tables import READING_COLUMNS, READING_FIELDS, reading_lines, unit_readings

KEY = "record_id"
TRAIN_FRACTION = 0.9
FOLDS = 3
VECTOR_MAX_CATEGORIES = 1550
# What a warning model is trained on.
WARNING_COLUMNS = [clf.FAILURE_LABEL, *clf.FAILURE_CATEGORIES, "reading"]
# The fixed rule compared against the classifier: warnings and errors point at the unit's component.
RULE_EVENTS = ("warning", "error")
TRAINING_SCHEMA = ", ".join(f"{n} {t}" for n, t in READING_FIELDS) + ", failure_class string"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed telemetry readings, nine columns."""
    return unit_readings(spark, data_dir).select(*READING_COLUMNS)


def failure_class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of units filed under the selected components (exact, case-sensitive text)."""
    return prepare.failure_class_filter(readings(spark, data_dir))


def pre_failure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of failed units under a selected component, taken no later than the failure."""
    return prepare.pre_failure_readings(readings(spark, data_dir))


def failure_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-failure readings labelled with the component when the failure is within 24 hours, else all_good."""
    return prepare.failure_horizon_labels(prepare.pre_failure_readings(readings(spark, data_dir)))


def fill_reading_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings with NULL numbers as 0 and NULL text as 'empty'; NaN and other values untouched."""
    return prepare.fill_reading_nulls(readings(spark, data_dir))


def failure_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filtered, labelled and filled readings the failure classifier trains on."""
    return prepare.failure_training_table(readings(spark, data_dir))


def stored_for_training(table: DataFrame) -> DataFrame:
    """``table`` written once and read back.

    Training and scoring read their rows many times.  Without this, each time would filter, label and hash all
    readings again, of which only some are labelled.
    """
    path = new_path(table.sparkSession, "failure_training_table")
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


def failure_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct units per failure class, to show the label balance before training."""
    return prepare.failure_class_counts(readings(spark, data_dir))


def failure_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class -> index by frequency, with the class's row count; the table inverts itself."""
    table = failure_training_table(spark, data_dir)
    v = vocab.category_vocabulary(table, [clf.FAILURE_LABEL])
    return v.select(F.col("value").alias("failure_class"), "n_rows", F.col("idx").alias("label_index"))


def reading_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled reading with its keyed 90/10 side and the hash value u."""
    sided = split.keyed_split(failure_training_table(spark, data_dir), KEY, TRAIN_FRACTION)
    return sided.select(KEY, "failure_class", "side", "u")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validation fold (0-2) of every training-side reading, from its record_id alone."""
    train, _ = split.train_test(failure_training_table(spark, data_dir), KEY, TRAIN_FRACTION)
    return split.assign_folds(train, KEY, FOLDS).select(KEY, "fold")


def encode_failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index and feature vector (numerics, then one-hot event type, channel, component)."""
    table = failure_training_table(spark, data_dir)
    enc = clf.fit_failure_encoding(table)
    out = enc.model.transform(table)
    return out.select(KEY, F.col(clf.LABEL_INDEX).cast("int").alias("label_index"),
                      features_array("features", out))


def failure_vector_index_map(spark: SparkSession, data_dir: str,
                             max_categories: int = VECTOR_MAX_CATEGORIES) -> DataFrame:
    """Categorical slots of the indexed failure vectors and the numbering of their values."""
    table = failure_training_table(spark, data_dir)
    enc = clf.fit_failure_encoding(table, one_hot=False)
    return profile.vector_category_map(enc.model.transform(table), "features", max_categories)


def _rule_scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = split.train_test(failure_training_table(spark, data_dir), KEY, TRAIN_FRACTION)
    rule = F.when(F.col("event_type").isin(*RULE_EVENTS), F.col("component")).otherwise(
        F.lit(prepare.HEALTHY_CLASS))
    return test.select("failure_class", rule.alias("predicted"))


def failure_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 of the fixed rule on the test side."""
    return metrics.weighted_class_metrics(_rule_scored_test(spark, data_dir), "failure_class", "predicted")


def failure_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed warning/error rule on the test side."""
    return metrics.confusion(_rule_scored_test(spark, data_dir), "failure_class", "predicted")


# ---------------------------------------------------------------- the tuned classifier

class TunedFailureModel:
    """Encoding fitted on all labelled rows, forest tuned by keyed 3-fold CV on the training side."""

    def __init__(self, table: DataFrame, parallelism: int | None = None, condense_above: int = clf.CONDENSE_ABOVE):
        self.encoding = clf.fit_failure_encoding(table)
        sided = split.keyed_split(table, KEY, TRAIN_FRACTION)
        encoded = split.assign_folds(self.encoding.model.transform(sided), KEY, FOLDS)
        train, self.bins = clf.training_rows(self.encoding, encoded.where(F.col("side") == "train"),
                                             [KEY, clf.LABEL_INDEX, "features"], KEY, condense_above, "fold")
        try:
            self.tuning = clf.cross_validate(train, "fold", FOLDS, parallelism=parallelism)
        finally:
            train.unpersist()
        self.forest = self.tuning.best_model
        self.model = clf.scoring_model(self.encoding, self.forest, self.bins)
        self.table = table

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with predicted_label and probability (array, in label index order) appended."""
        return self.model.transform(rows)

    def scored_with_side(self) -> DataFrame:
        return self.score(split.keyed_split(self.table, KEY, TRAIN_FRACTION))

    def predictions(self, side: str | None = None) -> DataFrame:
        """The table, or one side of it, with ``side``, ``predicted_label`` and ``probability`` (a vector)."""
        sided = split.keyed_split(self.table, KEY, TRAIN_FRACTION)
        return clf.score_rows(sided.where(F.col("side") == side) if side else sided, self.encoding, self.bins, self.forest)


def save_failure_model(spark: SparkSession, data_dir: str, path: str) -> TunedFailureModel:
    """Tune the classifier on the readings table and save its fitted stages to ``path``."""
    tuned = TunedFailureModel(failure_training_table(spark, data_dir))
    sinks.save_model(tuned.model, path)
    return tuned


def failure_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold accuracy of every forest candidate, and which one is chosen."""
    tuned = TunedFailureModel(failure_training_table(spark, data_dir))
    return clf.candidate_table(tuned.tuning, spark)


def failure_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees, depth, nodes, features and classes of the tuned and refitted forest."""
    tuned = TunedFailureModel(failure_training_table(spark, data_dir))
    return clf.forest_summary(tuned.forest, tuned.encoding.num_features, spark)


def failure_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, test error and class-weighted precision, recall and F1 of the tuned forest."""
    tuned = TunedFailureModel(failure_training_table(spark, data_dir))
    test = tuned.predictions("test")
    m = metrics.weighted_class_metrics(test, "failure_class", "predicted_label")
    return m.select("n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error"),
                    "weighted_precision", "weighted_recall", "weighted_f1")


def score_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled reading scored by the tuned forest: side, predicted class and class probabilities."""
    tuned = TunedFailureModel(failure_training_table(spark, data_dir))
    return tuned.predictions().select(KEY, "unit_id", "side", "failure_class", "predicted_label", clf.probability_array())


def failure_forest_vector_indexed(spark: SparkSession, data_dir: str, large_above: int = clf.CONDENSE_ABOVE) -> DataFrame:
    """Forest on vector-indexed features (slots with <= 1550 values categorical), scored on the test side.

    With more than ``large_above`` rows, only what training needs is cached, in few partitions.
    """
    table = failure_training_table(spark, data_dir)
    enc = clf.fit_failure_encoding(table, one_hot=False)
    sided = split.keyed_split(table, KEY, TRAIN_FRACTION)
    rf = clf.forest_classifier("indexed_features", max_bins=VECTOR_MAX_CATEGORIES, num_trees=100,
                               max_depth=5)
    encoded, partitions, n = enc.model.transform(sided), None, table.count()
    if n > large_above:
        encoded, partitions = encoded.select("side", clf.LABEL_INDEX, "features"), forest_partitions(spark, n)
    encoded = cache_for_training(encoded, partitions)
    try:
        # Category maps cover every labelled row, like the vocabularies; only the forest sees the split.
        slots = vector_indexer("features", "indexed_features", VECTOR_MAX_CATEGORIES).fit(encoded)
        train = encoded.where(F.col("side") == "train")
        indexed = slots.transform(train)
        require_rows_for_categories(indexed, "indexed_features", train.count())
        forest = rf.fit(indexed)
    finally:
        encoded.unpersist()
    model = PipelineModel(stages=list(enc.model.stages) + [slots, forest,
                                                            clf.label_converter(enc.class_labels)])
    scored = model.transform(sided.where(F.col("side") == "test"))
    return scored.select(KEY, "failure_class", "predicted_label")


def failure_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each source column contributes to the tuned forest; a share near 1 may give the answer away."""
    tuned = TunedFailureModel(failure_training_table(spark, data_dir))
    return spark.createDataFrame(clf.column_importance(tuned.encoding, tuned.forest),
                                 "column_name string, n_slots int, importance double")


# ---------------------------------------------------------------- running units

def latest_of_running_units(rows: DataFrame) -> DataFrame:
    """The latest reading under a selected component of each unit that has not failed.

    Whole rows are sorted by unit to find the latest, so those that can't be it are left out before.
    """
    failed = rows.where("failed = 1").select(F.col("unit_id").alias("_failed_unit")).distinct()
    usable = prepare.failure_class_filter(rows).where("acq_time IS NOT NULL AND NOT failed <=> 1")
    latest = usable.groupBy("unit_id").agg(F.max_by(F.struct(*READING_COLUMNS), F.struct("acq_time", "record_id")).alias("latest"))
    return latest.join(failed, F.col("unit_id").eqNullSafe(F.col("_failed_unit")), "left_anti").select("latest.*")


def unit_failure_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that have not failed, rated by how much their latest reading looks like one before a failure."""
    model = clf.WarningModel(stored_for_training(failure_training_table(spark, data_dir).select(*WARNING_COLUMNS)))
    scored = model.score(prepare.fill_reading_nulls(latest_of_running_units(readings(spark, data_dir))), prepare.HEALTHY_CLASS)
    return scored.select("unit_id", "record_id", "acq_time", "predicted_label", "risk")


def failure_warning_backtest(spark: SparkSession, data_dir: str, groups: int = 3) -> DataFrame:
    """Per failed unit, how many of its readings a model that never saw the unit would have got right.

    Units are divided into groups by a hash of their id; each group is scored by a model trained on the
    other groups.
    """
    table = stored_for_training(failure_training_table(spark, data_dir).withColumn("_group", keyed_bucket("unit_id", groups, "unit")))
    scored = None
    for group in range(groups):
        held_out, others = F.col("_group") == group, F.col("_group") != group
        if table.where(held_out).isEmpty() or table.where(others).isEmpty():
            continue
        part = clf.WarningModel(table.where(others)).score(table.where(held_out), prepare.HEALTHY_CLASS)
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        raise ValueError("a backtest needs labelled readings of units in at least two groups")
    due = F.col("failure_class") != prepare.HEALTHY_CLASS
    caught = due & (F.col("predicted_label") == F.col("failure_class"))
    return scored.groupBy("unit_id").agg(
        F.count_if(due).alias("n_due"), F.count_if(~due).alias("n_early"), F.count_if(caught).alias("n_caught"),
        F.count_if(~due & (F.col("predicted_label") != prepare.HEALTHY_CLASS)).alias("n_false"),
        F.max(F.when(caught, trunc_seconds("fail_time") - F.col("acq_time"))).alias("lead_seconds"))


def reading_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled reading with what its unit reported in the 24 hours up to it.

    A reading adds to its unit's running totals when it is taken and is taken off again just after 24 hours, so
    the work doesn't depend on how many readings fall into a day.
    """
    once = readings(spark, data_dir).where("acq_time IS NOT NULL").dropDuplicates([KEY])
    value = F.when(F.col("reading") != -1, F.col("reading")).cast("long")
    changes = once.select(
        KEY, "unit_id", F.when(prepare.is_pre_failure(), prepare.horizon_label()).alias("failure_class"),
        F.col("event_type").isin(*RULE_EVENTS).cast("long").alias("alert"), value.alias("value"),
        F.explode(F.array(F.lit(1), F.lit(-1))).alias("n"), "acq_time").withColumn(
        "at", F.col("acq_time") + F.when(F.col("n") < 0, prepare.HORIZON_SECONDS + 1).otherwise(0))
    signed = changes.withColumns({"alert": F.col("alert") * F.col("n"), "has_value": F.when(F.col("value").isNotNull(), F.col("n")),
                                  "value": F.col("value") * F.col("n")})
    described = add_running(signed, "unit_id", "at", prepare.HORIZON_SECONDS, {
        "n_readings": ("sum", "n"), "n_alerts": ("sum", "alert"), "n_values": ("sum", "has_value"), "total": ("sum", "value")})
    return described.where("n = 1 AND failure_class IS NOT NULL").select(
        KEY, "unit_id", "failure_class", "n_readings", "n_alerts", F.try_divide("total", "n_values").alias("mean_reading"))


def calibrated_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side readings with the model's risk of failure within 24 hours and the share of readings with such
    a risk that were in fact followed by a failure.

    The classifier trains on two folds of the training side.  The third shows how often each risk came true;
    isotonic regression turns these shares into a function that never falls.
    """
    sided = split.keyed_split(failure_training_table(spark, data_dir), KEY, TRAIN_FRACTION)
    table = stored_for_training(split.assign_folds(sided, KEY, FOLDS).select(KEY, "side", "fold", *WARNING_COLUMNS))
    train, test = table.where("side = 'train'"), table.where("side = 'test'")
    model = clf.WarningModel(train.where("fold > 0"))
    due = (F.col("failure_class") != prepare.HEALTHY_CLASS).cast("double").alias("due")
    seen = model.score(train.where("fold = 0"), prepare.HEALTHY_CLASS).select("risk", due)
    shares = seen.groupBy("risk").agg(F.avg("due").alias("due"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="risk", labelCol="due", weightCol="weight", predictionCol="calibrated_risk").fit(shares)
    scored = curve.transform(model.score(test, prepare.HEALTHY_CLASS))
    return scored.select(KEY, "failure_class", F.col("risk").alias("raw_risk"), "calibrated_risk")


# ---------------------------------------------------------------- telemetry CSV and exports

def load_reading_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed readings from the CSV lines, written as a table and read back."""
    path = path or new_path(spark, "loaded_readings")
    reading_export.load_reading_lines(reading_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validate_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of telemetry CSV lines with missing, extra or unparsable fields."""
    return reading_export.validate_reading_lines(reading_lines(spark, data_dir))


def export_failure_labels_single_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The training table as exactly one CSV data file with a header, read back with its types."""
    path = path or new_path(spark, "failure_labels_csv")
    sinks.write_csv(failure_training_table(spark, data_dir), path, single_file=True)
    return sinks.read_csv(spark, path, TRAINING_SCHEMA)


def failure_classification_job(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """CSV lines to tuned forest predictions of the test side, exported as CSV and returned.

    Fails before any work if ``export_path`` exists.
    """
    return classification_job(reading_lines(spark, data_dir), export_path)


def classification_job(lines: DataFrame, export_path: str | None = None) -> DataFrame:
    """Tuned forest predictions for the test side of telemetry CSV lines, exported as CSV and returned.

    ``lines`` is a line table of the exports (see :func:`tabml.sources.lines.read_lines`).
    Fails before any work if ``export_path`` exists.
    """
    spark = lines.sparkSession
    export_path = export_path or new_path(spark, "failure_predictions_csv")
    if path_exists(spark, export_path):
        raise FileExistsError(export_path)
    loaded = reading_export.load_reading_lines(lines).select(*READING_COLUMNS)
    tuned = TunedFailureModel(stored_for_training(prepare.failure_training_table(loaded)))
    scored = tuned.scored_with_side().where(F.col("side") == "test")
    sinks.write_csv(scored, export_path)
    return scored.select(KEY, "failure_class", "predicted_label", clf.probability_array())
