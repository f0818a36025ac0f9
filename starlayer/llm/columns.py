"""Columns that an operator passes through without looking at them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def hide_names(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with neutral names for all columns but ``used``, and a function that gives a result their own names again.

    So no name in the table, such as one with a dot, can clash with the columns that an operator adds. The
    result must start with the columns of ``docs``, in order.
    """
    names = docs.columns
    hidden = docs.toDF(*[name if name in used else f"passed{i}" for i, name in enumerate(names)])
    return hidden, lambda found: found.toDF(*names, *found.columns[len(names):])
