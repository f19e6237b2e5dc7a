"""Spark jobs that relate a game catalog's commercial metrics to the fan works written about its titles."""

__version__ = "0.1.0"
