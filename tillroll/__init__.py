"""Card-payment analytics on Spark: ingestion, validation, cleaning, corrections and reporting."""

__version__ = "0.2.0"
