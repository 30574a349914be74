"""Warehouse table and directory names for job outputs."""

# Raw data, as received.
RAW_ADS = "raw.ads"
RAW_CLICKS = "raw.raw_clicks"
RAW_PERFORMANCE = "raw.ad_performance"
RAW_CONNECTIONS = "raw.ad_connections"
REJECTED_LINES = "raw.rejected_lines"
UNENRICHED_LINES = "raw.unenriched_lines"

# Raw tables replicated from an external database.
SYNCED_LAYER = "synced"

# Cleaned data for features and models.
CLEAN_ADS = "clean.ads"
CLEAN_CLICKS = "clean.clicks"
CLEAN_PERFORMANCE = "clean.ad_performance"
CLEAN_CONNECTIONS = "clean.connections"

# Validated data for reports and dashboards.
VALID_ADS = "valid.ads"
VALID_CLICKS = "valid.clicks"
VALID_PERFORMANCE = "valid.ad_performance"
VALID_CONNECTIONS = "valid.connections"

# Annotated staging tables for data quality analysis.
STAGED_ADS = "staging.ads"
STAGED_CLICKS = "staging.clicks"
DEDUPLICATED_CLICKS = "staging.deduplicated_clicks"
STAGED_CONNECTIONS = "staging.connections"

# Classified clicks for billing.
ACCEPTED_CLICKS = "traffic.accepted_clicks"
QUARANTINED_CLICKS = "traffic.quarantined_clicks"

COUNTRY_LOOKUP = "features.country_lookup"
FRAUD_SIGNALS = "features.fraud_signals"
AD_FEATURES = "features.ad_features"
IP_FEATURES = "features.ip_features"
IP_SNAPSHOTS = "features.ip_snapshots"
REACH_SKETCHES = "features.reach_sketches"

GRAPH_NODES = "graph.nodes"
GRAPH_EDGES = "graph.edges"
GRAPH_COMMUNITIES = "graph.communities"
COMMUNITY_SUMMARY = "graph.community_summary"

DASHBOARD_LAYER = "bi"
PREDICTIONS = "bi.model_predictions"
AD_DAY_SCORES = "bi.ad_day_scores"
ANOMALIES = "bi.anomalies"

# One table per predefined query run from the command line.
RESULT_LAYER = "results"

# Tables maintained by streaming jobs.
LIVE_CLICKS = "live.logged_clicks"
LIVE_REJECTED_LINES = "live.rejected_lines"
UNIQUE_CLICKS = "live.unique_clicks"
BURST_ALERTS = "live.burst_alerts"
HOURLY_QUALITY = "live.hourly_quality"
IP_WATCHLIST = "live.ip_watchlist"
RAPID_IP_ALERTS = "live.rapid_ip_alerts"
SIGNAL_CLICKS = "live.signal_clicks"

LAYERS = ("raw", "clean", "valid", "staging", "features", "graph", "bi", "live")

# Directories alongside the layers.
EXPORTS = "exports"
MODELS = "models"
REPORTS = "reports"
CHECKPOINTS = "checkpoints"
RUNS = "runs"
