"""Ad click fraud detection with Spark: data cleaning, rules, features, graph analysis, ML and streaming."""

__version__ = "0.1.0"
