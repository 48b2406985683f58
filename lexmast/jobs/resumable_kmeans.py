"""Long-running k-means that checkpoints every iteration and resumes after an interruption."""

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lexmast import settings
from lexmast.operators import kmeans
from lexmast.operators.sizing import Rows
from lexmast.sources import files
from lexmast.sources.stored import Journal


def run(
    points: DataFrame,
    seeds: DataFrame,
    state_path: str,
    iterations: int,
    parameters: dict,
    stop_after: int | None = None,
) -> DataFrame:
    """Start or resume the fit checkpointed at ``state_path``, and return its latest centers.

    Args:
        parameters: JSON-serializable settings that produced ``points`` and ``seeds``. Resuming with
            different parameters or a different number of iterations raises ``ValueError``.
        stop_after: Stop once this iteration is checkpointed; a later call resumes from there.
    """
    settings.require_positive(iterations=iterations, stop_after=stop_after)
    spark = points.sparkSession
    parameters = json.loads(json.dumps(parameters | {"iterations": iterations}))
    commit_log = Journal(spark, f"{state_path}/journal")
    state = commit_log.latest() or {"parameters": parameters, "iteration": 0}
    if state["parameters"] != parameters:
        raise ValueError(
            f"{state_path} holds a run with {state['parameters']}, not {parameters}"
        )

    def load_centers():
        return spark.read.parquet(f"{state_path}/{state['centers']}")

    target_iteration = min(iterations, stop_after or iterations)
    if state["iteration"] < target_iteration:
        start_centers = load_centers() if state["iteration"] else seeds
        for centers in kmeans.iterate(
            points, start_centers, target_iteration - state["iteration"]
        ):
            state |= {
                "iteration": state["iteration"] + 1,
                "centers": f"centers/{uuid.uuid4().hex}",
            }
            _save_centers(spark, centers, f"{state_path}/{state['centers']}")
            commit_log.append(state)
    if state["iteration"] < target_iteration:
        # The fit converged early, so these are also the centers of the final iteration.
        commit_log.append(state | {"iteration": iterations})
    return load_centers()


def _save_centers(spark: SparkSession, centers: Rows, path: str) -> None:
    if isinstance(centers, DataFrame):
        centers.write.parquet(path)
    else:
        # Write from the driver: a Spark job for so few rows would take longer than the iteration.
        buffer = pa.BufferOutputStream()
        pq.write_table(centers, buffer)
        files.write_bytes(spark, path, buffer.getvalue().to_pybytes())
