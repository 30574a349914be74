"""Jobs that filter invalid traffic and geolocate clicks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators import cleaning, traffic
from clicksieve.operators.ip_features import DEFAULT_RISK_RULES, RiskRules, ip_features
from clicksieve.operators.joins import union_rows
from clicksieve.plans import layout
from clicksieve.plans.cleaning import RawTables
from clicksieve.sources.exports import export_csv, read_csv
from clicksieve.sources.scratch import materialize
from clicksieve.sources.warehouse import Warehouse


def filter_invalid_clicks(
    warehouse: Warehouse,
    raw: RawTables,
    now: datetime,
    rules: RiskRules = DEFAULT_RISK_RULES,
) -> DataFrame:
    """Overwrite the accepted and quarantined click tables, and export and return the daily statement per advertiser."""
    cleaned = (
        cleaning.clean_clicks(raw.clicks),
        raw.performance,
        cleaning.clean_connections(raw.connections),
    )
    classified = materialize(
        traffic.classify_clicks(raw.clicks, ip_features(*cleaned, rules), now)
    )
    is_valid = F.col("verdict") == traffic.VALID
    tables = {
        layout.ACCEPTED_CLICKS: classified.filter(is_valid),
        layout.QUARANTINED_CLICKS: classified.filter(~is_valid),
    }
    warehouse.replace_all(tables)
    statement = traffic.traffic_statement(
        union_rows(warehouse.read_all(*tables)), cleaning.standardize_names(raw.ads)
    )
    path = export_csv(statement, warehouse.path(layout.EXPORTS, "traffic_statement"))
    return read_csv(warehouse.spark, path, statement.schema)


def locate_clicks(
    warehouse: Warehouse, clicks: DataFrame, account_log: DataFrame
) -> DataFrame:
    """Rebuild the country lookup table from the account log, and use it to geolocate the clicks."""
    warehouse.replace(layout.COUNTRY_LOOKUP, traffic.country_lookup(account_log))
    return traffic.geolocate_clicks(clicks, warehouse.read(layout.COUNTRY_LOOKUP))
