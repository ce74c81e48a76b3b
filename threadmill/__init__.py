"""Spark jobs that turn captured forum and news pages into incrementally loaded comment tables."""

__version__ = "0.1.0"
