"""Spark jobs for change-only histories of tank game statistics and the analytics built on them."""

__version__ = "0.1.0"
