"""The command line of the training-data jobs."""

import argparse
from collections.abc import Sequence

from lexmast.cli import run_command
from lexmast.llm import jobs


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    return run_command(_build_parser(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexmast.llm")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job, *paths):
        # Options that aren't given are left out, so that the jobs' own defaults apply.
        sub = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        sub.set_defaults(job=job)
        for name in paths:
            sub.add_argument(f"--{name}", dest=f"{name}_path", required=True)
        return sub.add_argument

    vocabulary = {
        "help": "a tokenizer's JSON file; by default the one in $TOKENIZER_DIR"
    }
    end_id = {
        "type": int,
        "required": True,
        "help": "the id that follows each document",
    }

    option = command(jobs.fit_language, "input", "output")
    option("--max-passages", type=int, help="the size of the training sample")

    command(jobs.fit_toxicity, "input", "output", "labels")

    option = command(jobs.fit_secrets, "input", "output")
    option(
        "--reviewed",
        action="store_true",
        help="the input has before, value, after, is_secret",
    )
    option("--min-recall", type=float, help="on held-out secrets; 0.98 by default")

    option = command(jobs.filter_language, "input", "output", "model")
    option("--languages", nargs="+", help="by default, all that the model knows")
    option(
        "--min-score",
        type=float,
        help="the language's share of the words; 0.4 by default",
    )

    option = command(jobs.filter_toxicity, "input", "output", "model")
    option("--threshold", type=float, help="0.7 by default")

    command(jobs.redact_secrets, "input", "output", "model")

    option = command(jobs.deduplicate, "input", "output")
    option("--shingle-words", type=int, help="5 by default")
    option("--similarity", type=float, help="0.75 by default")

    option = command(jobs.decontaminate, "input", "output", "benchmark")
    option("--window-words", type=int, help="the length of a quote; 13 by default")
    option(
        "--min-percent",
        type=int,
        help="the quoted share of a dropped text; 5 by default",
    )
    option(
        "--slop", type=int, help="how many other words a quote may hold; 0 by default"
    )

    option = command(jobs.group_vectors, "input", "output")
    option("--min-cosine", type=float, help="0.95 by default")

    option = command(jobs.scan_licenses, "input", "output")
    option("--min-containment", type=float, help="0.8 by default")

    option = command(jobs.count_tokens, "state")
    option(
        "--batch",
        dest="batch_id",
        required=True,
        help="a name that is committed only once",
    )
    option("--input", dest="input_path", help="new and revised documents")
    option("--deletes", dest="deletes_path", help="a table of doc_id")
    option("--vocabulary", dest="vocabularies", action="append", **vocabulary)

    option = command(jobs.pack, "input", "output")
    option("--end-id", **end_id)
    option("--vocabulary", **vocabulary)
    option("--pad-id", type=int, help="0 by default")
    option("--sequence-tokens", type=int, help="4096 by default")

    option = command(jobs.write_tokens, "input", "output")
    option("--end-id", **end_id)
    option("--vocabulary", **vocabulary)

    command(jobs.read_tokens, "input", "output")
    return parser
