"""Count the words in text files and write sorted ``word,count`` files."""

from pyspark.sql import DataFrame, SparkSession

from lexmast.operators.sizing import ensure_min_partitions
from lexmast.operators.words import count_words
from lexmast.sources import files, word_csv
from lexmast.sources.lines import read_lines, require_valid_file_count


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    parallelism: int = 1,
    overwrite: bool = False,
) -> DataFrame:
    """Count the words in the input and return the counts.

    If ``output_path`` is set, the counts are written there and read back.

    Args:
        parallelism: Maximum number of output files, or -1 to let Spark decide. It doesn't limit
            the aggregation, which always uses the whole cluster.
        overwrite: Replace existing output instead of failing.
    """
    files.require_input_exists(spark, input_path)
    files.require_disjoint_paths(spark, input_path, output_path)
    require_valid_file_count(parallelism)
    if output_path and not overwrite and files.exists(spark, output_path):
        raise FileExistsError(f"the output {output_path} exists already")

    counts = count_words(ensure_min_partitions(read_lines(spark, input_path)))
    if not output_path:
        return counts
    word_csv.write(counts, output_path, parallelism, overwrite)
    return word_csv.read(spark, output_path)
