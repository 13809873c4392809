"""Append-only publication of table and model versions.

A version is published by creating a new pointer file whose name sorts after
every earlier one (nanosecond time, then a random suffix); readers take the
last name.  No file of an earlier run is replaced or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from muletrace.sources import files

PREFIX = "CURRENT-"


def publish(spark: SparkSession, home: str, target: str) -> None:
    files.write_text(spark, f"{home}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", target)


def current(spark: SparkSession, home: str) -> str | None:
    names = [n for n in files.names(spark, home) if n.startswith(PREFIX)]
    return files.read_text(spark, f"{home}/{names[-1]}").strip() if names else None


def new_version(home: str, prefix: str = "v") -> str:
    return f"{home}/{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
