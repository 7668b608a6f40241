"""Clean, explore and model raw tables entirely on Spark."""

__version__ = "0.1.0"
