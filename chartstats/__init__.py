"""PySpark jobs that clean, merge, shard and profile music-chart exports."""

__version__ = "0.1.0"
