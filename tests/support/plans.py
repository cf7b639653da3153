"""Physical plans as text."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as printed:
        frame.explain(mode)
    return printed.getvalue()


def get_shuffled_columns(frame: DataFrame) -> set[str]:
    """The names of the columns that pass through any shuffle by key."""
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)\nArguments: hashpartitioning",
        plan_of(frame, "formatted"),
    )
    return set(re.findall(r"(\w+)#", " ".join(exchanges)))


def get_columns_per_exchange(frame: DataFrame) -> list[set[str]]:
    """Per shuffle of any kind, the names of the columns that pass through it."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)\n", plan_of(frame, "formatted")
    )
    return [set(re.findall(r"(\w+)#", names)) for names in inputs]
