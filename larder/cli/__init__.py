"""Command-line interface with one command per job, plus data inspection commands."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from larder.cli import inspection, jobs
from larder.cli.commands import Invocation
from larder.operators.checks import ChecksFailedError
from larder.operators.dedup import DuplicateKeyError
from larder.sources.catalog import InvalidNameError
from larder.sources.snapshots import TableNotFoundError
from larder.warehouse.remote import IncompleteCopyError
from larder.warehouse.settings import MissingSettingsError

log = logging.getLogger("larder")

# Errors logged without a traceback, since the message is enough for an operator to act on.
_EXPECTED_ERRORS = (
    AnalysisException,
    ChecksFailedError,
    DuplicateKeyError,
    FileExistsError,
    FileNotFoundError,
    IncompleteCopyError,
    InvalidNameError,
    MissingSettingsError,
    TableNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="larder")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in [*jobs.commands, *inspection.commands]:
        subparser = subparsers.add_parser(command.name, help=command.run.__doc__)
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(Invocation(options))
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
