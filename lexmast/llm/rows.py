"""Schema-agnostic helpers for filtering and annotating rows by ``doc_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct

from lexmast.operators.joins import lookup_join


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``; false for a null id."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def join_by_doc_id(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct and left join ``annotations`` on ``doc_id``."""
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return lookup_join(rows, annotations, ["doc_id"], "left")
