"""Monitor prescribing rates across many practices with Spark."""

__version__ = "0.1.0"
