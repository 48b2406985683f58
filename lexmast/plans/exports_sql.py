"""DuckDB SQL reference implementations of the queries in ``exports``."""

from lexmast.plans.words_sql import WORD_COUNT

WORD_CSV_SINK = WORD_COUNT

WORD_SORT = (
    f"SELECT *, row_number() OVER (ORDER BY word) AS line_no FROM ({WORD_COUNT})"
)

CLUSTER_CSV_SINK = "SELECT cluster_id, lat, lon, run_id FROM cluster_points"
