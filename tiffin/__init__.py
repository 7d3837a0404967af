"""PySpark batch and streaming jobs for a meal-subscription service."""

__version__ = "0.1.0"
