"""Soft clustering with a Gaussian mixture model, fitted by expectation-maximization (EM).

Spark ML's GaussianMixture isn't used because it can't start from given centers or keep their ids.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    covar_pop,
    exp,
    greatest,
    lit,
    log1p,
    struct,
    var_pop,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lexmast import settings
from lexmast.operators import kmeans
from lexmast.operators.layout import to_list_array
from lexmast.operators.point_blocks import PointBlocks, compute_z_order
from lexmast.operators.ranking import add_row_number
from lexmast.operators.sizing import (
    Rows,
    to_dataframe,
    collect_if_small,
    materialize_and_count,
    rebatch_into_blocks,
)
from lexmast.scratch import checkpoint, checkpoint_to_parquet

# Regularizes both variances, so that a component at a single position stays about 100 m wide.
_MIN_VARIANCE = 1e-6

# Components whose total responsibility (effective point count) doesn't exceed this are dropped.
_MIN_MASS = 1e-6

# Each chunk of adjacent points shares a list of candidate components. A component is pruned if its
# log density is provably below another's by more than the cutoff for every point in the chunk,
# which makes its contribution negligible at double precision.
_CHUNK_SIZE = 512
_LOG_PROB_CUTOFF = 50.0

_MOMENTS = ("mass", "lat", "lon", "lat_lat", "lat_lon", "lon_lon", "log_likelihood")
_MOMENT_SCHEMA = pa.schema(
    [("row", pa.int64()), *[(name, pa.float64()) for name in _MOMENTS]]
)
_MEMBERSHIPS = "array<struct<cluster_id: long, probability: double>>"


class Ellipses(NamedTuple):
    """Some or all components of a mixture: one array per parameter, one entry per component.

    Methods optionally take the points' log densities under the full mixture. If those are omitted,
    these components are treated as the full mixture.
    """

    cluster_id: np.ndarray
    share: np.ndarray
    lat: np.ndarray
    lon: np.ndarray
    var_lat: np.ndarray
    covariance: np.ndarray
    var_lon: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Ellipses":
        """Create an instance from an Arrow table with a column for each field."""
        return cls(*(column.to_numpy() for column in table.select(cls._fields).columns))

    def moments(
        self, coords: np.ndarray, log_densities: np.ndarray | None = None
    ) -> pa.Table:
        """Return each component's responsibility-weighted moment sums about its current mean."""
        sums = np.zeros((len(_MOMENTS), len(self.share)))
        for chunk, components, responsibilities, log_density in self._by_run(
            coords, log_densities
        ):
            d_lat = coords[0, chunk] - self.lat[components, None]
            d_lon = coords[1, chunk] - self.lon[components, None]
            terms = (1.0, d_lat, d_lon, d_lat**2, d_lat * d_lon, d_lon**2, log_density)
            sums[:, components] += [
                np.sum(responsibilities * term, axis=1) for term in terms
            ]
        return pa.table([np.arange(len(self.share)), *sums], schema=_MOMENT_SCHEMA)

    def refit(self, moments: pa.Table, n_points: int) -> tuple[pa.Table, float]:
        """Run the M-step on fully aggregated ``moments``.

        Returns the updated components and their contribution to the mean log-likelihood.
        """
        non_empty = moments.filter(moments["mass"].to_numpy() > _MIN_MASS)
        indices, mass, *sums, log_likelihood = (
            column.to_numpy() for column in non_empty.columns
        )
        d_lat, d_lon, lat_lat, lat_lon, lon_lon = np.array(sums) / mass
        refitted = Ellipses(
            self.cluster_id[indices],
            mass / n_points,
            self.lat[indices] + d_lat,
            self.lon[indices] + d_lon,
            lat_lat - d_lat**2 + _MIN_VARIANCE,
            lat_lon - d_lat * d_lon,
            lon_lon - d_lon**2 + _MIN_VARIANCE,
        )
        return pa.table(refitted._asdict()), log_likelihood.sum() / n_points

    def log_density(self) -> Column:
        """Return the log of these components' contribution to each point's density."""

        @arrow_udf("double")
        def compute(lat: pa.Array, lon: pa.Array) -> pa.Array:
            log_densities = np.empty(len(lat))
            for chunk, _, _, log_density in self._by_run(np.array([lat, lon])):
                log_densities[chunk] = log_density
            return pa.array(log_densities)

        return compute("lat", "lon")

    def memberships(self, min_probability: float, *log_density_columns: str) -> Column:
        """Return each point's most likely component and any others reaching ``min_probability``."""

        @arrow_udf(_MEMBERSHIPS)
        def compute(*columns: pa.Array) -> pa.Array:
            values, matches = np.array(columns), []
            for chunk, components, responsibilities, _ in self._by_run(
                values[:2], *values[2:]
            ):
                component_idx, point_idx = np.nonzero(
                    responsibilities
                    >= np.minimum(responsibilities.max(axis=0), min_probability).clip(
                        1e-300
                    )
                )
                matches.append(
                    (
                        chunk[point_idx],
                        self.cluster_id[components[component_idx]],
                        responsibilities[component_idx, point_idx],
                    )
                )
            point_idx, ids, probabilities = map(np.concatenate, zip(*matches))
            order = np.argsort(point_idx)
            fields = {"cluster_id": ids[order], "probability": probabilities[order]}
            return to_list_array(
                np.bincount(point_idx, minlength=values.shape[1]), fields
            )

        return compute("lat", "lon", *log_density_columns)

    def _by_run(
        self, coords: np.ndarray, log_densities: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield point indices, candidate components, responsibilities and log densities by chunk."""
        determinant = self.var_lat * self.var_lon - self.covariance**2
        log_peak = np.log(self.share / (2 * np.pi * np.sqrt(determinant)))
        # Upper bound on the standard deviations per degree, in any direction.
        max_sigmas_per_degree = np.sqrt((self.var_lat + self.var_lon) / determinant)

        def squared_mahalanobis(components, positions):
            _, _, lat, lon, var_lat, covariance, var_lon = (
                values[components, None] for values in self
            )
            d_lat = positions[0] - lat
            d_lon = positions[1] - lon
            numerator = (
                var_lon * d_lat - 2 * covariance * d_lon
            ) * d_lat + var_lat * d_lon**2
            return numerator / determinant[components, None]

        order = np.argsort(compute_z_order(coords), kind="stable")
        for start in range(0, len(order), _CHUNK_SIZE):
            chunk = order[start : start + _CHUNK_SIZE]
            chunk_coords = coords[:, chunk]
            centroid = chunk_coords.mean(axis=1, keepdims=True)
            margin = max_sigmas_per_degree * np.hypot(*(chunk_coords - centroid)).max()
            distance = np.sqrt(squared_mahalanobis(slice(None), centroid)[:, 0])
            upper_bound = log_peak - np.maximum(distance - margin, 0) ** 2 / 2
            components = np.flatnonzero(
                upper_bound
                >= np.max(log_peak - (distance + margin) ** 2 / 2) - _LOG_PROB_CUTOFF
            )
            log_probs = (
                log_peak[components, None]
                - squared_mahalanobis(components, chunk_coords) / 2
            )
            log_density = (
                _log_sum_exp(log_probs)
                if log_densities is None
                else log_densities[chunk]
            )
            yield chunk, components, np.exp(log_probs - log_density), log_density


def fit(
    points: DataFrame, centers: DataFrame, iterations: int, tolerance: float = 1e-3
) -> DataFrame:
    """Fit a mixture initialized from the points nearest each center, and return its ``Ellipses``.

    Stops early when the mean log-likelihood improves by less than ``tolerance``. Coordinates must
    be finite. A model that exceeds the broadcast limit is sent to the executors in slices.
    """
    settings.require_positive(iterations=iterations)
    points = points.select("lat", "lon")
    n_points = points.count()
    initial_model = (
        kmeans.label(points, centers)
        .groupBy("cluster_id")
        .agg(
            count("*") / max(n_points, 1),
            avg("lat"),
            avg("lon"),
            var_pop("lat") + _MIN_VARIANCE,
            covar_pop("lat", "lon"),
            var_pop("lon") + _MIN_VARIANCE,
        )
    )
    model = collect_if_small(initial_model.toDF(*Ellipses._fields))
    log_likelihood = -np.inf
    with PointBlocks(points, n_points, kmeans.center_layout(centers)) as blocks:
        for _ in range(iterations if n_points else 0):
            prev_log_likelihood = log_likelihood
            if isinstance(model, pa.Table):
                model, log_likelihood = _run_em_step(
                    blocks, Ellipses.of(model), n_points
                )
            else:
                model, log_likelihood = _run_em_step_sliced(points, model, n_points)
            if log_likelihood - prev_log_likelihood < tolerance:
                break
    return to_dataframe(points.sparkSession, model)


def add_memberships(
    points: DataFrame, ellipses: Rows, min_probability: float = 0.01
) -> DataFrame:
    """Add ``memberships``, most likely first, and the remaining probability as ``rest``.

    The most likely ``cluster_id`` is always included, along with any whose ``probability`` is at
    least ``min_probability``. This bounds the array length regardless of the number of components.
    """
    columns = points.columns
    ellipses = collect_if_small(ellipses)
    if isinstance(ellipses, pa.Table):
        points = points.withColumn(
            "_found", Ellipses.of(ellipses).memberships(min_probability)
        )
    else:
        points = _add_log_density(points, ellipses).withColumn(
            "_found", array().cast(_MEMBERSHIPS)
        )
        for model_slice in _iter_model_slices(ellipses):
            slice_memberships = model_slice.memberships(min_probability, "_density")
            points = checkpoint(
                points.withColumn("_found", concat("_found", slice_memberships))
            )

    def compare_by_probability_desc(a, b):
        a, b = (struct(-m["probability"], m["cluster_id"]) for m in (a, b))
        return (a > b).cast("int") - (a < b).cast("int")

    ranked = array_sort("_found", compare_by_probability_desc)
    filtered = F.filter(
        ranked, lambda m, i: (i == 0) | (m["probability"] >= min_probability)
    )
    remainder = aggregate(
        "memberships", lit(1.0), lambda acc, m: acc - m["probability"]
    )
    points = points.select(*columns, filtered.alias("memberships"))
    return points.withColumn("rest", greatest(remainder, lit(0.0)))


def _run_em_step(
    blocks: PointBlocks, ellipses: Ellipses, n_points: int
) -> tuple[pa.Table, float]:
    def compute_moments(block):
        return ellipses.moments(block.coords)

    moments = blocks.total(
        compute_moments, _MOMENT_SCHEMA, ["row"], len(ellipses.share)
    )
    return ellipses.refit(moments, n_points)


def _run_em_step_sliced(
    points: DataFrame, model: DataFrame, n_points: int
) -> tuple[Rows, float]:
    points = _add_log_density(points, model)

    def refit_slice(model_slice):
        def compute_moments(batches):
            for table in rebatch_into_blocks(batches):
                *coords, log_densities = np.array(table.columns)
                yield from model_slice.moments(
                    np.array(coords), log_densities
                ).to_batches()

        moments = points.mapInArrow(compute_moments, from_arrow_schema(_MOMENT_SCHEMA))
        totals = moments.groupBy("row").sum(*_MOMENTS).toDF(*_MOMENT_SCHEMA.names)
        refitted, log_likelihood = model_slice.refit(totals.toArrow(), n_points)
        return (
            checkpoint_to_parquet(
                to_dataframe(points.sparkSession, refitted), "ellipses"
            ),
            log_likelihood,
        )

    refitted_slices, log_likelihoods = zip(*map(refit_slice, _iter_model_slices(model)))
    return collect_if_small(reduce(DataFrame.union, refitted_slices)), sum(
        log_likelihoods
    )


def _add_log_density(points: DataFrame, model: DataFrame) -> DataFrame:
    points = points.withColumn("_density", lit(-np.inf))
    for model_slice in _iter_model_slices(model):
        acc = col("_density")
        slice_log_density = model_slice.log_density()
        total = greatest(acc, slice_log_density) + log1p(
            exp(-F.abs(acc - slice_log_density))
        )
        points = checkpoint(points.withColumn("_density", total))
    return points


def _iter_model_slices(model: DataFrame) -> Iterator[Ellipses]:
    slice_size = settings.max_broadcast_rows(model.sparkSession)
    numbered, n_components = materialize_and_count(
        add_row_number(model, ["cluster_id"], "_place")
    )
    for offset in range(0, n_components, slice_size):
        yield Ellipses.of(
            numbered.where(
                col("_place").between(offset + 1, offset + slice_size)
            ).toArrow()
        )


def _log_sum_exp(log_probs: np.ndarray) -> np.ndarray:
    max_log_prob = log_probs.max(axis=0)
    return max_log_prob + np.log(np.exp(log_probs - max_log_prob).sum(axis=0))
