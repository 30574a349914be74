"""Jobs that train, evaluate, save and apply fraud models."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.concurrency import run_concurrently
from clicksieve.functions.columns import as_indicator
from clicksieve.functions.times import utc_date
from clicksieve.ml import metrics
from clicksieve.ml.classifiers import (
    Classifier,
    fit_boosted_trees,
    fit_hashed_logistic,
    fit_logistic,
)
from clicksieve.ml.cross_validation import random_search
from clicksieve.ml.forest import ROWS_PER_CLASS, ForestSettings, fit_forest
from clicksieve.ml.isolation_forest import fit_isolation_forest, with_anomaly_scores
from clicksieve.ml.training_data import (
    FEATURES,
    NUMERIC_FEATURES,
    ensure_two_classes,
    require_rows,
    split_by_time,
)
from clicksieve.operators.ad_days import AD_DAY
from clicksieve.operators.downloads import (
    CATEGORICAL_COLUMNS,
    TRAFFIC_FEATURES,
    build_download_training_data,
)
from clicksieve.operators.joins import join_lookup, combine_summaries, union_rows
from clicksieve.operators.ordering import get_top_rows
from clicksieve.operators.sampling import TRAIN, stratified_split
from clicksieve.operators.signals import SIGNAL_COLUMNS, SIGNAL_KEY
from clicksieve.plans import layout
from clicksieve.sources.exports import export_csv, export_json
from clicksieve.sources.scratch import materialize
from clicksieve.sources.versions import get_latest_version_path, new_version
from clicksieve.sources.warehouse import Warehouse

BASELINE_FOREST = ForestSettings(trees=300)
LIGHT_FOREST = ForestSettings(trees=200)
BASELINE_MODEL = "baseline_forest"
NUM_PUBLISHED_ANOMALIES = 20


@dataclass(frozen=True)
class Holdout:
    """A train/test dataset with a ``split`` column, materialized because training reads it repeatedly."""

    rows: DataFrame

    @classmethod
    def at_random(cls, training_data: DataFrame, seed: int = 42) -> "Holdout":
        """Hold out a random 25% of ad-days, stratified by class."""
        return cls(stratified_split(materialize(training_data), AD_DAY, seed=seed))

    @classmethod
    def for_baseline(cls, training_data: DataFrame, seed: int = 42) -> "Holdout":
        """Split like ``at_random``, falling back to proxy labels if there is only one class."""
        return cls(
            stratified_split(
                ensure_two_classes(materialize(training_data)), AD_DAY, seed=seed
            )
        )

    @classmethod
    def by_time(cls, df: DataFrame, now: datetime) -> "Holdout":
        """Hold out the latest week, to mirror how a production model is applied to new data."""
        return cls(split_by_time(materialize(df), now))

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.filter(F.col("split") != TRAIN)

    def sizes(self) -> DataFrame:
        """Return a single row with the training and test row counts."""
        is_train = F.col("split") == TRAIN
        return self.rows.agg(
            F.count_if(is_train).alias("n_train"), F.count_if(~is_train).alias("n_test")
        )


def predict_label(
    probability_col: str = "pred_proba", threshold: float = metrics.DEFAULT_THRESHOLD
) -> Column:
    """Return 1 where the probability is at or above the threshold, otherwise 0."""
    return as_indicator(F.col(probability_col) >= threshold)


def save_model(warehouse: Warehouse, name: str, model: Classifier) -> str:
    """Save a model and its categorical encoding under ``name``, replacing the previous version. Return its path."""
    with new_version(warehouse.spark, warehouse.path(layout.MODELS, name)) as path:
        model.save(path)
    return path


def load_model(warehouse: Warehouse, name: str) -> Classifier:
    """Load the latest version of the named model."""
    return Classifier.load(
        warehouse.spark,
        get_latest_version_path(warehouse.spark, warehouse.path(layout.MODELS, name)),
    )


def _save_and_score(
    warehouse: Warehouse, name: str, model: Classifier, holdout: Holdout
) -> DataFrame:
    """Save a model and return the test set with a ``score`` column. Forests score using their saved nodes."""
    saved_model = Classifier(
        model.pipeline, saved_at=save_model(warehouse, name, model)
    )
    return materialize(
        saved_model.predict(holdout.test, "score").select(*AD_DAY, "label", "score")
    )


def _select_threshold(tuning_result: DataFrame) -> float:
    row = tuning_result.first()
    return row.threshold if row else metrics.DEFAULT_THRESHOLD


def _publish_predictions(
    warehouse: Warehouse, scored: DataFrame, tuned_threshold: float
) -> None:
    predictions = scored.withColumnRenamed("score", "pred_proba").withColumns(
        {
            "pred_label_05": predict_label(),
            "pred_label_best": predict_label(threshold=tuned_threshold),
        }
    )
    warehouse.replace(layout.PREDICTIONS, predictions)


def _write_report(warehouse: Warehouse, name: str, summary: DataFrame) -> None:
    export_json(
        summary.withColumn("features_used", F.lit(list(FEATURES))),
        warehouse.path(layout.REPORTS, name),
    )


def train_baseline(
    warehouse: Warehouse,
    training_data: DataFrame,
    settings: ForestSettings = BASELINE_FOREST,
    seed: int = 42,
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Train and save the baseline forest, tune its threshold, write its report and publish its test predictions."""
    holdout = Holdout.for_baseline(training_data, seed)
    forest = fit_forest(holdout.train, AD_DAY, settings, seed, rows_per_class)
    scored = _save_and_score(warehouse, BASELINE_MODEL, forest, holdout)
    counts = metrics.threshold_counts(scored)
    tuning_result = materialize(metrics.tune_threshold(counts))
    threshold = _select_threshold(tuning_result)

    def write_metrics() -> None:
        tuned = tuning_result.withColumnRenamed("threshold", "value").withColumn(
            "target_recall", F.lit(metrics.TARGET_RECALL)
        )
        tuned_report = metrics.nested_report(
            metrics.confusion_matrix(scored, threshold)
        )
        summaries = [
            metrics.ranking_metrics(counts).select("roc_auc", "pr_auc"),
            metrics.nested_report(metrics.confusion_matrix(scored)),
            holdout.sizes(),
            tuned.select(F.struct("*").alias("threshold")),
            tuned_report.toDF("report_at_best_thr", "confusion_matrix_at_best_thr"),
        ]
        _write_report(warehouse, BASELINE_MODEL, combine_summaries(summaries))

    run_concurrently(
        warehouse.spark,
        write_metrics,
        lambda: _publish_predictions(warehouse, scored, threshold),
    )
    return warehouse.read(layout.PREDICTIONS)


def score_ad_days(
    warehouse: Warehouse, ad_days: DataFrame, model_name: str = BASELINE_MODEL
) -> DataFrame:
    """Score ad-days with a saved forest and overwrite the scores table. Labels are not required."""
    scored = load_model(warehouse, model_name).predict(
        ad_days.select(*AD_DAY, *FEATURES)
    )
    warehouse.replace(
        layout.AD_DAY_SCORES,
        scored.select(*AD_DAY, "pred_proba", predict_label().alias("pred_label")),
    )
    return warehouse.read(layout.AD_DAY_SCORES)


def compare_models(
    warehouse: Warehouse,
    training_data: DataFrame,
    settings: ForestSettings = LIGHT_FOREST,
    seed: int = 42,
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Train, save and evaluate a logistic regression and a forest on one split. Publish the forest's predictions."""
    holdout = Holdout.at_random(training_data, seed)

    def evaluate_model(name: str, model: Classifier) -> DataFrame:
        scored = _save_and_score(warehouse, name, model, holdout)
        counts = metrics.threshold_counts(scored)
        if name == "rf":
            _publish_predictions(
                warehouse, scored, _select_threshold(metrics.tune_threshold(counts))
            )
        ranking = (
            metrics.ranking_metrics(counts)
            .drop("n_rows")
            .withColumnRenamed("n_positive", "test_positives")
        )
        confusion = metrics.confusion_matrix(scored)
        summary = materialize(
            combine_summaries(
                [holdout.sizes(), ranking, confusion, metrics.nested_report(confusion)]
            )
        )
        _write_report(warehouse, name, summary)
        return summary.select(
            F.lit(name).alias("model"),
            "n_train",
            "n_test",
            *ranking.columns,
            *confusion.columns
        )

    evaluations = run_concurrently(
        warehouse.spark,
        lambda: evaluate_model("logreg", fit_logistic(holdout.train)),
        lambda: evaluate_model(
            "rf", fit_forest(holdout.train, AD_DAY, settings, seed, rows_per_class)
        ),
    )
    return union_rows(evaluations)


def tune_forest(
    warehouse: Warehouse,
    training_data: DataFrame,
    seed: int = 42,
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Tune forest hyperparameters on the training split only, save the refitted best model, and return the trials."""
    train_split = Holdout.at_random(training_data, seed).train
    trials, best_model = random_search(
        train_split, AD_DAY, seed=seed, rows_per_class=rows_per_class
    )
    save_model(warehouse, "tuned_forest", best_model)
    return trials


def train_on_signals(
    warehouse: Warehouse, labelled_signals: DataFrame, now: datetime, seed: int = 42
) -> DataFrame:
    """Train and save boosted trees on historical signals, and export predictions for the latest week."""
    holdout = Holdout.by_time(labelled_signals, now)
    model = fit_boosted_trees(holdout.train, SIGNAL_COLUMNS, seed=seed)
    save_model(warehouse, "boosted_signals", model)
    scored = model.predict(holdout.test).select(*SIGNAL_KEY, "label", "pred_proba")
    predictions = scored.withColumn("pred_label", predict_label())
    export_csv(predictions, warehouse.path(layout.EXPORTS, "signal_predictions"))
    return predictions


def train_on_downloads(
    warehouse: Warehouse, log: DataFrame, now: datetime
) -> DataFrame:
    """Train and save a download prediction model on historical clicks, score the latest week and report metrics."""
    holdout = Holdout.by_time(
        build_download_training_data(log).withColumn(
            "as_of_date", utc_date(F.col("click_time"))
        ),
        now,
    )
    model = fit_hashed_logistic(holdout.train, CATEGORICAL_COLUMNS, TRAFFIC_FEATURES)
    save_model(warehouse, "downloads", model)
    scored = materialize(
        model.predict(holdout.test, "score").select(
            "ip", *CATEGORICAL_COLUMNS, "click_time", "label", "score"
        )
    )
    export_json(
        metrics.ranking_metrics(metrics.threshold_counts(scored)),
        warehouse.path(layout.REPORTS, "downloads"),
    )
    return scored.withColumnRenamed("score", "pred_proba").withColumn(
        "pred_label", predict_label()
    )


def find_anomalies(
    warehouse: Warehouse, ad_days: DataFrame, seed: int = 42
) -> DataFrame:
    """Score every ad-day with an isolation forest and publish the top anomalies. Return all scores."""
    features = materialize(ad_days.select(*AD_DAY, *NUMERIC_FEATURES))
    scored = with_anomaly_scores(
        features, fit_isolation_forest(features, AD_DAY, NUMERIC_FEATURES, seed=seed)
    )
    warehouse.replace(
        layout.ANOMALIES,
        get_top_rows(scored, "anomaly_score", NUM_PUBLISHED_ANOMALIES, AD_DAY),
    )
    return scored


def find_signal_anomalies(
    signals: DataFrame, now: datetime, seed: int = 42
) -> DataFrame:
    """Fit an isolation forest on historical (ad, IP address) signals, and score the latest week's signals.

    The stored signals count distinct ads per IP for the last 24 hours only, so that count is recomputed for every day.
    The outlier threshold also comes from historical data, so a week under attack has more outliers than a normal one.
    """
    signals = materialize(signals)
    ip_day_keys = ["as_of_date", "ip_address"]
    daily_ad_counts = signals.groupBy(*ip_day_keys).agg(
        F.count("*").alias("uniq_ads_ip_24h")
    )
    signals = join_lookup(
        signals.drop("uniq_ads_ip_24h"), daily_ad_counts, ip_day_keys
    ).select(*signals.columns)
    holdout = Holdout.by_time(
        signals.withColumns(
            {name: F.col(name).cast("double") for name in SIGNAL_COLUMNS}
        ),
        now,
    )
    require_rows(holdout.train)
    forest = fit_isolation_forest(holdout.train, SIGNAL_KEY, SIGNAL_COLUMNS, seed=seed)
    return with_anomaly_scores(holdout.test.drop("split"), forest, usual=holdout.train)
