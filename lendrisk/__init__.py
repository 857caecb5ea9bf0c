"""Consumer credit risk and collections analytics on Apache Spark."""

__version__ = "0.1.0"
