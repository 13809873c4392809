"""Small batches for functions that turn texts into larger results."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: Rows whose results a worker holds at once.
ROWS = 256


def small(batches: Iterator[pd.Series], rows: int = ROWS) -> Iterator[pd.Series]:
    """Cut batches into smaller ones, so that results leave the worker before the next are made."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
