"""Conversions between Arrow data and the NumPy arrays used inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Sites(NamedTuple):
    """Sites or centers as arrays, sorted by group and then by tie-breaking rank."""

    groups: np.ndarray
    ranks: np.ndarray
    ids: np.ndarray
    coords: np.ndarray


class ColumnLayout(NamedTuple):
    """Column names for the coordinates, the group key, and a site's id and rank."""

    axes: tuple[str, ...]
    by: str | None
    id: str
    rank: str

    @property
    def keys(self) -> list[str]:
        """The group key column as a list, empty if there is none."""
        return [self.by] if self.by else []

    def locate(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the group keys, and the coordinates with shape (axes, rows) and nulls as NaN."""
        groups = table[self.by].to_numpy() if self.by else np.zeros(table.num_rows)
        coords = np.array(
            [table[axis].to_numpy() for axis in self.axes], dtype=np.float64
        )
        return groups.astype(np.int64), coords

    def sites(self, table: pa.Table) -> Sites:
        """Convert an Arrow table to ``Sites``."""
        groups, coords = self.locate(table)
        ranks, ids = (
            table[name].to_numpy().astype(np.int64) for name in (self.rank, self.id)
        )
        order = np.lexsort((ranks, groups))
        return Sites(groups[order], ranks[order], ids[order], coords[:, order])


def to_list_array(
    lengths: np.ndarray, values: np.ndarray | dict[str, np.ndarray]
) -> pa.Array:
    """Split flat ``values`` into lists of the given ``lengths``. A dict produces struct elements."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(values.values(), list(values))
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
