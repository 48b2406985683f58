"""Save and load fitted models, so that one job can train a model and later jobs score consistently.

A model file is a NumPy archive of plain arrays, stored on any file system that Spark can access.
Loading it executes no code. Its ``layout`` identifies the model type and feature version.
"""

import io
import zipfile
import zlib

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from lexmast.sources import files


def save(spark: SparkSession, path: str, layout: str, **arrays: ArrayLike) -> None:
    """Write the arrays to a new model file. Raises ``FileExistsError`` if ``path`` exists."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    buffer = io.BytesIO()
    np.savez_compressed(buffer, layout=layout, **arrays)
    files.write_bytes(spark, path, buffer.getvalue())


def load(spark: SparkSession, path: str, layout: str) -> dict[str, np.ndarray]:
    """Load a model's arrays. Raises ``ValueError`` on a corrupt file or a layout mismatch."""
    files.require_input_exists(spark, path)
    try:
        arrays = dict(np.load(io.BytesIO(files.read_bytes(spark, path))))
    except (ValueError, EOFError, zipfile.BadZipFile, zlib.error) as error:
        raise ValueError(f"{path} is not an intact model file") from error
    if (actual_layout := str(arrays.pop("layout", "no model"))) != layout:
        raise ValueError(f"{path} holds {actual_layout}, not {layout}")
    return arrays
