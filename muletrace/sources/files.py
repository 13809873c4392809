"""Small files and folder listings on any file system that Spark can reach."""

from __future__ import annotations

import hashlib
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _at(spark, path)
    return fs.exists(place)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder; none if it does not exist."""
    fs, place = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file, with its folders, under a temporary name and rename it, so readers see all or nothing."""
    folder, _, name = path.rpartition("/")
    fs, hidden = _at(spark, f"{folder}/.{name}.tmp")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(hidden, spark._jvm.org.apache.hadoop.fs.Path(path)):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, place = _at(spark, path)
    stream = fs.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def input_mark(*tables: DataFrame) -> str:
    """A short mark of the files behind some tables; it changes when a file is added, removed or rewritten.

    Spark lists the files in parallel, without reading them.  A folder with more files than there are tables
    belongs to a table of many files and is listed as a whole.
    """
    files = sorted({unquote(path) for table in tables for path in table.inputFiles()})
    in_folder = Counter(path.rpartition("/")[0] for path in files)
    places = sorted({folder if in_folder[folder] > len(tables) else path for path in files for folder in [path.rpartition("/")[0]]})
    if not places:
        return "empty"
    listed = tables[0].sparkSession.read.format("binaryFile").load(places).select("path", "length", "modificationTime")
    row = F.xxhash64("path", "length", "modificationTime")
    found = listed.agg(F.count("*"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_xor(row)).first()
    return hashlib.sha1(repr(tuple(found)).encode()).hexdigest()[:12]
