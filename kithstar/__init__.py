"""Friend-network and business-review analytics on Apache Spark."""

__version__ = "0.2.0"
