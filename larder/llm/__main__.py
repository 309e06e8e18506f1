"""Run one corpus query on a folder of tables: ``python -m larder.llm NAME --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from larder.cli.commands import OUT_OPTION, Invocation
from larder.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder.llm")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "spark" in inspect.signature(query).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data", required=True, help="the folder of the tables"
            )
            subparser.add_argument(OUT_OPTION.flag, **OUT_OPTION.settings)
    invocation = Invocation(parser.parse_args(argv))
    invocation.deliver(
        invocation.options.query(invocation.spark, invocation.options.data)
    )


if __name__ == "__main__":
    main()
