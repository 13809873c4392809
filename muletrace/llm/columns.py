"""Column helpers for work on whole texts inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it, even inside lambdas, in ``body``.

    A column that a lambda refers to by name may be computed again for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
