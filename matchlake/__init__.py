"""Matchlake: a Spark lakehouse for league football, from raw season files to live tables."""

__version__ = "0.1.0"
