"""Reading physical plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame

from wickline.sources import table


def get_plan_text(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


def get_plan_nodes(rows: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_plan_text(rows), re.MULTILINE)


@contextmanager
def written_plans() -> Iterator[list[list[str]]]:
    """The plan nodes of each write to a table's partitions within the block."""
    plans, writer = [], table.parquet_writer
    with mock.patch.object(
        table,
        "parquet_writer",
        lambda rows: plans.append(get_plan_nodes(rows)) or writer(rows),
    ):
        yield plans
