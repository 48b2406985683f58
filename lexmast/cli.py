"""CLI with one subcommand per file-based job, plus ``query`` for queries over a data directory."""

import argparse
import ast
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lexmast.jobs import (
    cell_cluster,
    cell_label,
    city_extract,
    cluster_series,
    tower_ingest,
    word_count,
)
from lexmast.plans import clustering, exports, runs, streams, towers, words
from lexmast.session import build_session
from lexmast.sources import files
from lexmast.sources.tables import overwrite_table

_ERROR_EXIT_CODE = 2


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Without ``--output``, the rows are printed as CSV."""
    return run_command(_build_parser(), arguments)


def run_command(
    parser: argparse.ArgumentParser, arguments: Sequence[str] | None
) -> int:
    """Parse the arguments and call the selected ``job`` with a session and the other options."""
    options = vars(parser.parse_args(arguments))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lexmast").setLevel(logging.INFO)
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **options)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"lexmast: {error}", file=sys.stderr)
        return _ERROR_EXIT_CODE
    if "output_path" not in options:
        with suppress(BrokenPipeError):
            csv.writer(sys.stdout, lineterminator="\n").writerows(
                result.toLocalIterator()
            )
    return 0


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that run over a data directory, keyed by name."""
    return {
        name: function
        for module in (words, towers, clustering, runs, exports, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexmast")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, job, summary, output_required=False):
        # Suppress unset options so that each job's own defaults apply.
        sub = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        sub.set_defaults(job=job)
        sub.add_argument("--input", dest="input_path", required=True)
        sub.add_argument("--output", dest="output_path", required=output_required)
        return sub

    parallelism_kwargs = {
        "type": int,
        "help": "the most output files; -1 leaves their number to Spark",
    }

    sub = add_command("word-count", word_count.run, "count the words of text files")
    sub.add_argument("--parallelism", **parallelism_kwargs)
    sub.add_argument("--overwrite", action="store_true", help="replace earlier output")

    sub = add_command(
        "cell-cluster", cell_cluster.run, "cluster other towers around LTE towers"
    )
    sub.add_argument("--mnc", help="cluster only these networks, like 1;6;78")
    sub.add_argument(
        "--k", type=int, help="start from the first k LTE towers instead of all"
    )
    sub.add_argument("--iterations", type=int, help="10 by default")
    sub.add_argument(
        "--centers", dest="centers_path", help="also store the final centers here"
    )
    sub.add_argument("--parallelism", **parallelism_kwargs)

    sub = add_command(
        "cell-label", cell_label.run, "label the towers of an export with saved centers"
    )
    sub.add_argument(
        "--centers", dest="centers_path", required=True, help="a Parquet table"
    )
    sub.add_argument("--mnc", help="label only these networks, like 1;6;78")
    sub.add_argument("--parallelism", **parallelism_kwargs)

    sub = add_command(
        "cluster-series",
        cluster_series.run,
        "turn a clustering result into plot series",
    )
    sub.add_argument(
        "--quarantine", dest="quarantine_path", help="keep malformed lines here"
    )
    sub.add_argument(
        "--header", action="store_true", help="skip the first line of each file"
    )

    sub = add_command(
        "tower-ingest", tower_ingest.run, "store exports as a typed table", True
    )
    sub.add_argument("--quarantine", dest="quarantine_path", required=True)

    add_command(
        "reject-report",
        _with_parquet_output(tower_ingest.report_files),
        "count exports' invalid lines",
    )

    sub = add_command(
        "city-extract", city_extract.run, "cut a box out of tower exports", True
    )
    sub.add_argument(
        "--box", type=float, nargs=4, required=True, metavar=city_extract.Box._fields
    )
    sub.add_argument("--parallelism", **parallelism_kwargs)

    sub = add_command(
        "query",
        _with_parquet_output(_query),
        "run a query over a folder of Parquet tables",
    )
    sub.add_argument(
        "name", choices=get_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--set",
        dest="parameters",
        type=_parameter,
        action="append",
        metavar="NAME=VALUE",
        help="a parameter of the query, like k=100 or networks=[1,6]",
    )
    return parser


def _query(
    spark: SparkSession, name: str, input_path: str, parameters: Sequence[tuple] = ()
) -> DataFrame:
    query = get_queries()[name]
    parameters = dict(parameters)
    valid_params = list(inspect.signature(query).parameters)[2:]
    if unknown_params := parameters.keys() - valid_params:
        raise ValueError(
            f"{name} has no parameter {min(unknown_params)}; it has {valid_params}"
        )
    return query(spark, input_path, **parameters)


def _with_parquet_output(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job so that its result is written as Parquet when ``output_path`` is given."""

    def run(spark, output_path=None, **options):
        files.require_input_exists(spark, options["input_path"])
        files.require_disjoint_paths(spark, options["input_path"], output_path)
        result = job(spark, **options)
        return overwrite_table(result, output_path) if output_path else result

    return run


def _parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value
