"""Text files with a header row, loaded by column name.

Files of one folder may have their columns in different orders and may hold columns that
nobody asked for, so each file's own header decides. Quoted values may hold separators,
quotes and line breaks, which is why a file is read by one task, from its start.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes at the start of a file that hold its header.
HEADER_BYTES = 1 << 16
#: Headers that are fetched at a time.
FILES_AT_ONCE = 16


def _places(file: str, header: list[str], wanted: Mapping[str, str]) -> list[int]:
    """Where each wanted header stands in a file; the first of equal headers counts."""
    names = [name.strip() for name in header]
    for name in wanted.values():
        if name not in names:
            raise ValueError(f"{file} has no column with the header {name!r}")
    return [names.index(name) for name in wanted.values()]


def _header(spark: SparkSession, file: str, sep: str) -> list[str]:
    """The first row of a file; none if the file is empty."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        start = (codec.createInputStream(stream) if codec else stream).readNBytes(HEADER_BYTES)
    finally:
        stream.close()
    text = bytes(start).decode("utf-8-sig", errors="replace")
    return next((row for row in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if row), [])


def _same_path(file: str | Column) -> Column:
    """Paths name their file system with one slash or with three."""
    return F.regexp_replace(file, "^([^:/]+):/+", "$1:/")


def read_by_header(spark: SparkSession, path: str, headers: Mapping[str, str], sep: str = ",") -> DataFrame:
    """Read delimited text files as text columns, found by their headers in each file.

    ``headers`` maps a result column to its header; an empty header stands for a column
    without one. The result also has ``file``, the path of each row's file. Values are kept as
    they stand, except that empty ones become null. A file that lacks a header is refused
    with its name, before any row is read; a file without any row is an empty table.
    """
    files = spark.read.schema("c0 string").csv(path).inputFiles()
    with ThreadPool(FILES_AT_ONCE) as pool:
        found = pool.map(lambda file: _header(spark, file, sep), files)
    places = [(file, _places(unquote(file), header, headers)) for file, header in zip(files, found, strict=True) if header]
    columns = [f"c{i}" for i in range(max(map(len, found), default=0) or 1)]
    options = {
        "sep": sep, "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = spark.read.schema(", ".join(f"{c} string" for c in columns)).options(**options).csv(path)
    rows = rows.select(F.col("_metadata.file_path").alias("file"), F.array(*columns).alias("_values"))
    known = spark.createDataFrame(places, "path string, _places array<int>").select(_same_path("path").alias("_path"), "_places")
    rows = rows.join(F.broadcast(known), _same_path("file") == F.col("_path"), "left")
    at = F.coalesce("_places", F.raise_error(F.concat(F.lit("no header was read of "), "file")).cast("array<int>"))
    # Paths come encoded as in a URL, but with plus signs as they are.
    file = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    values = [F.nullif(F.get("_values", F.get("_at", F.lit(i))), F.lit("")).alias(name) for i, name in enumerate(headers)]
    return rows.withColumn("_at", at).select(file.alias("file"), *values)
