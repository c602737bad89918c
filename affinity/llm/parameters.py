"""Save and load a small model's parameters as one JSON line on any Spark-supported file system."""

import json
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from affinity.runtime import create_small_dataframe


def save_parameters(spark: SparkSession, folder: str, **parameters: Any) -> None:
    """Write JSON-serializable values and NumPy arrays to ``folder``. Fails if it already exists."""
    json_line = json.dumps(parameters, default=np.ndarray.tolist)
    create_small_dataframe(spark, [(json_line,)], "value string").write.text(folder)


def load_parameters(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load saved parameters without loss of precision. Arrays are returned as lists."""
    return json.loads(spark.read.text(folder).first().value)
