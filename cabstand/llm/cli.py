"""Command-line entry points for running a single corpus operator or a multi-stage pipeline."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cabstand.cli.options import add_options
from cabstand.llm import queries
from cabstand.llm.stages import Stage, save_stages
from cabstand.session import build_session
from cabstand.sources.results import save_result

_OPERATORS = (
    queries.url_verdicts,
    queries.document_fingerprints,
    queries.quality_scores,
    queries.texts_without_boilerplate,
    queries.language_model_scores,
    queries.maximal_conversations,
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.mixed_document_usage,
)
_MAX_DISPLAY_CHARS = 60


def run_operator(argv: Sequence[str] | None = None) -> int:
    """Run the operator named in the arguments, save its result and return the exit code."""
    parser = ArgumentParser(
        "cabstand.llm", description="Apply an operator to a data folder."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="OPERATOR")
    for query in _OPERATORS:
        help_text = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=help_text, description=help_text
        )
        add_options(subparser, ("data", "output"), ())
        subparser.set_defaults(query=query)

    def job(spark: SparkSession, args: Namespace) -> DataFrame:
        return save_result(args.query(spark, args.data), args.output, args.name)

    return _run(parser, job, argv)


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    side_tables: Mapping[str, Sequence[str]],
    argv: Sequence[str] | None = None,
) -> int:
    """Save each stage's output, print how much text remains after it, and return the exit code."""
    stage_list = "\n".join(f"  {name}" for name, _ in stages)
    parser = ArgumentParser(
        description=f"Pass a data folder's documents through these stages:\n{stage_list}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    add_options(parser, ("data", "output"), ())
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the saved stages whose inputs are unchanged",
    )

    def job(spark: SparkSession, args: Namespace) -> DataFrame:
        return save_stages(
            spark, stages, side_tables, args.data, args.output, args.resume
        )

    return _run(parser, job, argv)


def _run(
    parser: ArgumentParser,
    job: Callable[[SparkSession, Namespace], DataFrame],
    argv: Sequence[str] | None,
) -> int:
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    try:
        result = job(build_session(args.master), args)
        if args.show:
            result.show(args.show, truncate=_MAX_DISPLAY_CHARS)
    except (AnalysisException, FileExistsError, ValueError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0
