"""Helpers for avoiding repeated evaluation of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that downstream operators reuse its result instead of recomputing it.

    Spark inlines a projected expression into the filters and lambdas that use it, regardless of cost. Generator output
    cannot be inlined, so this explodes a single-element array.
    """
    return explode(array(expr))
