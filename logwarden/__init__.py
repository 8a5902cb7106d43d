"""Access-audit analytics on Spark: detect, explain and respond to anomalous access."""

__version__ = "0.1.0"
