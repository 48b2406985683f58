"""Sampling of candidate initial centers from all points with k-means|| (Bahmani et al., 2012)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from lexmast.operators.joins import lookup_join
from lexmast.operators.nearest import find_nearest_site
from lexmast.operators.ranking import top_n_per_group
from lexmast.operators.sizing import coalesce_large_scan
from lexmast.scratch import checkpoint

_SAMPLING_ROUNDS = 5
_MIN_SAMPLES_PER_ROUND = 400


def sample_candidates(points: DataFrame, k: int, by: str | None = None) -> DataFrame:
    """Sample about ``5 * k`` distinct positions, or all of them if there are fewer.

    A candidate's ``weight`` is the number of points nearest to it. Each round weights positions by
    their squared distance to the earlier candidates, so remote points are represented as well as
    dense areas. If ``by`` names an integer column, each of its values is sampled separately.
    """
    keys = [by] if by else []
    positions = points.groupBy(*keys, "lat", "lon").count()
    positions = checkpoint(positions.withColumn("id", xxhash64(*keys, "lat", "lon")))

    def sample_round(
        df: DataFrame, sampling_weight: Column, round_idx: int
    ) -> DataFrame:
        # Taking the smallest exponential variates gives a weighted sample without replacement.
        uniform = (shiftrightunsigned(xxhash64("id", lit(round_idx)), 12) + 0.5) / 2**52
        df = coalesce_large_scan(df.withColumn("time", -log(uniform) / sampling_weight))
        sampled = top_n_per_group(
            df, keys, ["time", "id"], max(k, _MIN_SAMPLES_PER_ROUND)
        )
        return sampled.select(*keys, col("id").alias("candidate"), "lat", "lon")

    candidates = checkpoint(sample_round(positions, col("count"), 0))
    for round_idx in range(1, _SAMPLING_ROUNDS):
        sampling_weight = col("count") * col("distance") ** 2
        remaining = find_nearest_site(positions, candidates, "candidate", by=by).filter(
            sampling_weight > 0
        )
        candidates = checkpoint(
            candidates.unionByName(sample_round(remaining, sampling_weight, round_idx))
        )
    nearest = find_nearest_site(positions, candidates, "candidate", by=by)
    weights = nearest.groupBy("candidate").agg(
        F.sum("count").cast("double").alias("weight")
    )
    return lookup_join(candidates, weights, ["candidate"]).select(
        *keys, "weight", "lat", "lon"
    )
