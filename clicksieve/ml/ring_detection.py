"""Classify IP addresses as fraud ring members using traffic and shared-identifier features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import all_not_null
from clicksieve.functions.emails import mailbox_of
from clicksieve.functions.rates import share
from clicksieve.functions.text import lower_trimmed
from clicksieve.functions.times import HOUR, elapsed, utc_hour
from clicksieve.graph.communities import NODE
from clicksieve.graph.identity_graph import IDENTIFIER_TYPES, address_identifiers
from clicksieve.ml.classifiers import fit_boosted_trees
from clicksieve.operators.identities import with_normalized_email
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.sampling import TRAIN, stratified_split
from clicksieve.operators.signals import NIGHT_ENDS_AT_HOUR
from clicksieve.sources.scratch import materialize

UNLABELLED = "unlabelled"


def _traffic_features(log: DataFrame) -> DataFrame:
    click_count = F.count("*")
    return log.groupBy("ip").agg(
        F.max(F.col("is_synthetic_fraud").cast("int")).alias("label"),
        click_count.alias("clicks"),
        F.count_distinct("user_id").alias("accounts"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct(lower_trimmed(F.col("country"))).alias("countries"),
        F.count_distinct("ad_id").alias("ads"),
        share(click_count, F.count_distinct("ad_id")).alias("clicks_per_ad"),
        share(F.count_if(F.col("is_attributed") == 1), click_count).alias(
            "download_rate"
        ),
        share(
            F.count_if(utc_hour(F.col("click_time")) < NIGHT_ENDS_AT_HOUR), click_count
        ).alias("night_rate"),
        elapsed(F.min("click_time"), F.max("click_time"), HOUR).alias("active_hours"),
    )


def _link_features(log: DataFrame) -> DataFrame:
    """Per IP and identifier type, count total and shared identifiers and the min and max number of IPs sharing one.

    The minimum distinguishes a fraud ring from a common fingerprint shared by thousands of unrelated users.
    """
    normalized_log = log.withColumn(
        "email", F.coalesce(mailbox_of(F.col("email")), "email")
    )
    identifiers = address_identifiers(normalized_log)
    shared_identifiers = (
        identifiers.groupBy(*NODE)
        .agg(F.count("*").alias("sharers"))
        .filter(F.col("sharers") > 1)
    )
    return (
        join_lookup(identifiers, shared_identifiers, NODE)
        .groupBy("ip")
        .pivot("node_type", list(IDENTIFIER_TYPES))
        .agg(
            F.count("node").alias("count"),
            F.count("sharers").alias("shared"),
            F.min("sharers").alias("smallest_circle"),
            F.max("sharers").alias("largest_circle"),
        )
    )


def address_features(log: DataFrame) -> DataFrame:
    """Return each IP's features and ``label`` (1 if any click came from a ring, null if no click is labelled)."""
    log = with_normalized_email(log.filter(all_not_null("ip")))
    features = _traffic_features(log).join(_link_features(log), "ip", "left")
    return features.fillna(0, features.drop("ip", "label").columns)


def classify_ring_addresses(log: DataFrame, seed: int = 42) -> DataFrame:
    """Train on 75% of the labelled IPs and predict the probability of ring membership for every IP."""
    ip_features = materialize(address_features(log))
    feature_columns = ip_features.drop("ip", "label").columns
    dataset = stratified_split(ip_features, ["ip"], seed=seed)
    dataset = dataset.withColumn(
        "split", F.when(all_not_null("label"), F.col("split")).otherwise(UNLABELLED)
    )
    model = fit_boosted_trees(
        dataset.filter(F.col("split") == TRAIN), feature_columns, seed=seed
    )
    return model.predict(dataset).select("ip", "label", "split", "pred_proba")
