"""Reconcile, clean, review and load recurring feeds of job requisitions on Spark."""

__version__ = "0.1.0"
