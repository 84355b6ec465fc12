"""Command-line interface with one subcommand per job."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from cabstand.cli.commands import build_parser
from cabstand.plans.reports.jobs import ReportError
from cabstand.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print the first rows of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
        if args.show:
            result_df.show(args.show, truncate=False)
    except (AnalysisException, FileExistsError, ReportError, ValueError) as error:
        print(f"cabstand: {error}", file=sys.stderr)
        return 1
    return 0
