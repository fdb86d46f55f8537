"""Versioned JSON storage for fitted models, each a few named arrays. Old versions are retained."""

from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from chartstats.sources.filesystem import Journal


def save_model(spark: SparkSession, path: str, model: Mapping[str, ArrayLike]) -> None:
    """Save ``model`` as the latest version at ``path``."""
    journal = Journal(spark, path)
    arrays = {name: np.asarray(values).tolist() for name, values in model.items()}
    journal.append({"model": arrays}, after=journal.latest())


def load_model(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the latest model version from ``path``."""
    entry = Journal(spark, path).latest()
    if entry is None:
        raise FileNotFoundError(f"No model has been stored at {path}")
    return {name: np.array(values) for name, values in entry["model"].items()}
