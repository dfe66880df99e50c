"""Booking cancellation prediction on Spark: loading, features, training, evaluation and serving."""

__version__ = "0.1.0"
