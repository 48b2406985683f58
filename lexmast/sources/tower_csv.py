"""Read and write tower exports: unquoted CSV with one header line, parsed by field position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    size,
    split,
    struct,
    trim,
    when,
)

from lexmast.functions.fields import parse_double, parse_int
from lexmast.operators.ranking import running_count, add_row_number_from_chunks
from lexmast.sources.lines import (
    ANY_FILE_COUNT,
    SPLIT_KEYS,
    limit_output_files,
    read_lines_without_headers,
    read_numbered_lines,
)

HEADER = "radio,mcc,net,area,cell,unit,lon,lat,range_m,samples,changeable,created,updated,avg_signal"

# Zero-based indexes of the fields required for clustering.
_FIELD_INDEXES = {"radio": 0, "net": 2, "cell": 4, "lon": 6, "lat": 7}
_PARSERS = {
    "net": parse_int,
    "cell": parse_int,
    "lon": parse_double,
    "lat": parse_double,
}
_MIN_FIELDS = max(_FIELD_INDEXES.values()) + 1

# Only the CSV writer can add a header to each file. These options make it write each line verbatim
# as a single field, by using special characters that cannot occur within a line.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\r",
    "comment": "\r",
    "quote": "",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

COLUMNS = list(_FIELD_INDEXES)
OK = "ok"
SKIPPED_HEADER = "header"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed ``COLUMNS`` (null if unparseable) and add an ``outcome``.

    The outcome is the first match among blank, short, bad_net, bad_cell, bad_lon, bad_lat and ok.
    """
    raw_cols = {name: get("_fields", index) for name, index in _FIELD_INDEXES.items()}
    outcome = when(trim("line") == "", "blank").when(
        size("_fields") < _MIN_FIELDS, "short"
    )
    for name in _PARSERS:
        outcome = outcome.when(col(name).isNull(), f"bad_{name}")
    return (
        lines_df.withColumn("_fields", split("line", ",", _MIN_FIELDS + 1))
        .withColumns(
            raw_cols | {name: parse(raw_cols[name]) for name, parse in _PARSERS.items()}
        )
        .withColumn("outcome", outcome.otherwise(OK))
        .drop("_fields")
    )


def scan(spark: SparkSession, path: str) -> DataFrame:
    """Number and parse every line, keeping the raw ``line`` only for invalid records.

    The first line of each file gets the outcome ``SKIPPED_HEADER`` regardless of its content.
    """

    def parse(df):
        is_valid = col("outcome") == OK
        return parse_lines(df).withColumns(
            {
                "line": when(~is_valid, col("line")),
                "_valid_no": running_count(is_valid, SPLIT_KEYS),
            }
        )

    outcome = when(col("line_no") == 1, SKIPPED_HEADER).otherwise(col("outcome"))
    return read_numbered_lines(spark, path, parse).withColumn("outcome", outcome)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read tower records with their global line number as ``seq``, dropping invalid lines."""
    return scan(spark, path).filter(col("outcome") == OK).select("seq", *COLUMNS)


def read_unnumbered(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read``, but in one lazy scan with no checkpoint; ``seq`` is only a sort key."""
    parsed_df = parse_lines(read_lines_without_headers(spark, path))
    tower_array = when(col("outcome") == OK, array(struct(*COLUMNS)))
    # Use inline instead of a filter, which would make Spark re-parse the line for each predicate.
    return parsed_df.select("seq", inline(tower_array))


def number_towers(scanned_df: DataFrame) -> DataFrame:
    """Return the valid towers from ``scan`` with their ``file`` and a gapless, 1-based ``seq``."""
    numbered_df = add_row_number_from_chunks(
        scanned_df.filter(col("outcome") == OK), SPLIT_KEYS, "_valid_no"
    )
    return numbered_df.select(col("_valid_no").alias("seq"), "file", *COLUMNS)


def write_lines(
    lines_df: DataFrame, path: str, parallelism: int = ANY_FILE_COUNT
) -> None:
    """Write each ``line`` verbatim with ``HEADER`` in every file, overwriting existing output."""
    output_df = limit_output_files(
        lines_df.select(col("line").alias(HEADER)), parallelism
    )
    output_df.write.options(**_VERBATIM_CSV_OPTIONS).csv(
        path, mode="overwrite", header=True
    )
