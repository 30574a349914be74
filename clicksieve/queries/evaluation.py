"""Queries that evaluate click-through rate as a standalone fraud score."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.ml import metrics
from clicksieve.plans import layout
from clicksieve.sources.exports import export_json
from clicksieve.sources.scratch import materialize
from clicksieve.sources.tables import read_table
from clicksieve.sources.warehouse import Warehouse

_SCORED_SQL = """
SELECT perf_id, clicks / impressions AS score, fraud
FROM ad_performance WHERE fraud IS NOT NULL AND clicks IS NOT NULL AND impressions > 0
"""


def _load_scored_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_by_click_rate(read_table(spark, data_dir, "ad_performance"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score threshold."""
    return metrics.pr_curve(
        metrics.threshold_counts(_load_scored_performance(spark, data_dir))
    )


PR_CURVE_SQL = f"""
SELECT threshold, tp, fp, tp / (tp + fp) AS precision, ifnull(tp / nullif(max(tp) OVER (), 0), 0) AS recall
FROM (
    SELECT DISTINCT score AS threshold, count(*) FILTER (fraud) OVER at_least AS tp,
           count(*) FILTER (NOT fraud) OVER at_least AS fp
    FROM ({_SCORED_SQL}) WINDOW at_least AS (ORDER BY score DESC)
)
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision."""
    return metrics.ranking_metrics(
        metrics.threshold_counts(_load_scored_performance(spark, data_dir))
    )


# ROC AUC is the normalized Mann-Whitney U statistic, computed from the positives' mean ranks.
RANKING_METRICS_SQL = f"""
WITH ranked AS (
    SELECT fraud, precision, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank
    FROM ({_SCORED_SQL}) JOIN ({PR_CURVE_SQL}) ON score = threshold
)
SELECT count(*) AS n_rows, count(*) FILTER (fraud) AS n_positive,
       (avg(mean_rank) FILTER (fraud) - (n_positive + 1) / 2) / nullif(n_rows - n_positive, 0) AS roc_auc,
       if(n_positive < n_rows, avg(precision) FILTER (fraud), NULL) AS pr_auc
FROM ranked
"""


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes precision with at least 80% recall."""
    return metrics.tune_threshold(
        metrics.threshold_counts(_load_scored_performance(spark, data_dir))
    )


TUNED_THRESHOLD_SQL = f"""
SELECT if(recall >= 0.8, 'target_recall', 'f1_opt') AS strategy, threshold, precision, recall
FROM ({PR_CURVE_SQL})
ORDER BY strategy DESC, if(recall >= 0.8, precision, 2 * precision * recall / (precision + recall + 1e-9)) DESC,
         threshold
LIMIT 1
"""


def thresholds_for_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that maximize recall at precision targets of 50%, 80%, 90% and 95%."""
    return metrics.thresholds_for_precision(
        metrics.threshold_counts(_load_scored_performance(spark, data_dir))
    )


PRECISION_THRESHOLDS_SQL = f"""
SELECT DISTINCT ON (target_precision) target_precision, threshold, precision, recall
FROM ({PR_CURVE_SQL}) RIGHT JOIN (SELECT unnest([0.5, 0.8, 0.9, 0.95]::DOUBLE[]) AS target_precision)
  ON precision >= target_precision
ORDER BY tp DESC, fp
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and accuracy at a threshold of 0.5, and export them as a nested JSON report."""
    confusion = materialize(
        metrics.confusion_matrix(_load_scored_performance(spark, data_dir))
    )
    export_json(
        metrics.nested_report(confusion),
        Warehouse.fresh(spark).path(layout.REPORTS, "click_rate_score"),
    )
    return metrics.classification_report(confusion)


CLASSIFICATION_REPORT_SQL = f"""
WITH judged AS (SELECT fraud::INTEGER AS actual, (score >= 0.5)::INTEGER AS predicted FROM ({_SCORED_SQL})),
classes AS (
    SELECT class::VARCHAR AS entry,
           count(*) FILTER (actual = class) AS support,
           count(*) FILTER (actual = class AND predicted = 0) AS predicted_0,
           count(*) FILTER (actual = class AND predicted = 1) AS predicted_1,
           ifnull(avg((actual = class)::INTEGER) FILTER (predicted = class), 0) AS precision,
           ifnull(avg((predicted = class)::INTEGER) FILTER (actual = class), 0) AS recall,
           ifnull(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           ifnull(avg((actual = predicted)::INTEGER), 0) AS accuracy
    FROM range(2) labels(class) LEFT JOIN judged ON true GROUP BY class
), weighted AS (
    SELECT *, unnest(['macro avg', 'weighted avg']) AS mean, unnest([1, support]) AS weight FROM classes
)
FROM classes
UNION ALL
SELECT mean, sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
       ifnull(weighted_avg(precision, nullif(weight, 0)), 0), ifnull(weighted_avg(recall, nullif(weight, 0)), 0),
       ifnull(weighted_avg(f1, nullif(weight, 0)), 0), max(accuracy)
FROM weighted GROUP BY mean
"""


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for the top k rows by score."""
    return metrics.precision_at_k(_load_scored_performance(spark, data_dir), "perf_id")


PRECISION_AT_K_SQL = f"""
WITH ranked AS (SELECT fraud, row_number() OVER (ORDER BY score DESC, perf_id) AS place FROM ({_SCORED_SQL}))
SELECT k, count(*) FILTER (place <= k) AS reviewed, count(*) FILTER (place <= k AND fraud) AS hits,
       ifnull(hits / nullif(reviewed, 0), 0) AS precision,
       ifnull(hits / nullif(count(*) FILTER (fraud), 0), 0) AS recall
FROM (VALUES (10), (100), (1000), (10000)) sizes(k) LEFT JOIN ranked ON true
GROUP BY k
"""
