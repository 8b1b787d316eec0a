"""Spark jobs that load, clean, maintain and analyse a registry of clinical studies."""

__version__ = "0.1.0"
