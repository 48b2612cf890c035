"""Declarative definition of CLI subcommands."""

from argparse import Action, Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler function's name and docstring.

    ``locations`` maps positional arguments to their help text, and ``options`` maps flags to their
    ``add_argument`` keyword arguments.
    """

    run: Callable[[SparkSession, Namespace], None]
    locations: Mapping[str, str]
    options: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def register(self, subparsers: Action) -> None:
        """Register the command with the object returned by ``add_subparsers``."""
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=self.run)
        for arg_name, help_text in self.locations.items():
            parser.add_argument(arg_name, help=help_text)
        for flag, kwargs in self.options.items():
            parser.add_argument(flag, **kwargs)
