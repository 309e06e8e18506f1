"""Command registration, shared options and the execution context for CLI commands."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.lakehouse import ORDERS, Lakehouse
from larder.session import build_session
from larder.sources.tables import Table
from larder.warehouse.settings import Warehouse


class Option:
    """A command-line argument definition, passed to ``argparse``'s ``add_argument``."""

    def __init__(self, flag: str, **settings: object) -> None:
        self.flag = flag
        self.settings = settings


LAKE_OPTIONS = (
    Option("--root", required=True, help="the folder that holds all environments"),
    Option("--catalog", default=Lakehouse.catalog),
    Option("--environment", default=Lakehouse.environment),
)
FEED_OPTIONS = (
    *LAKE_OPTIONS,
    Option("--source", default=ORDERS, help="the name of the order feed"),
)
TABLE_OPTIONS = (
    *LAKE_OPTIONS,
    Option("table", metavar="LAYER.NAME", help="a table, such as silver.orders"),
)
OUT_OPTION = Option(
    "--out", help="a new folder for the whole result; else its first rows are shown"
)

_PREVIEW_ROWS = 50


@dataclass
class Invocation:
    """Execution context for one command run. The Spark session is created lazily."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"larder {self.options.command}"
        )

    @cached_property
    def lake(self) -> Lakehouse:
        options = self.options
        return Lakehouse(self.spark, options.root, options.catalog, options.environment)

    @cached_property
    def table(self) -> Table:
        layer, _, name = self.options.table.partition(".")
        return self.lake.table(layer, name)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.from_environment(self.spark)

    def deliver(self, result: DataFrame) -> None:
        """Write the result as Parquet to ``--out`` if set; otherwise show a preview."""
        if self.options.out:
            result.write.parquet(self.options.out)
        else:
            result.show(_PREVIEW_ROWS, truncate=60)


type Run = Callable[[Invocation], None]


@dataclass(frozen=True)
class Command:
    """A command handler and its options. The handler supplies the command name and help text."""

    run: Run
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


class CommandRegistry(list[Command]):
    """The commands registered by one module."""

    def add(self, *options: Option) -> Callable[[Run], Run]:
        """Return a decorator that registers a function as a command."""

        def register(handler: Run) -> Run:
            self.append(Command(handler, options))
            return handler

        return register
