"""Explicit schemas and readers for the input tables.

Every reader takes a path and an optional format. Parquet is the default; the
CRM exports can also be read as ``;``-separated CSV with a header, and the
snapshot file as comma CSV whose first column is a row label. Schemas are always
given explicitly, so no job depends on inference.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecast import config
from pipecast.sources.delimited import read_by_header

_S = T.StringType()

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", _S),
        T.StructField("loaded_at", T.TimestampType()),
        *[
            T.StructField(c, _S)
            for c in (
                "dt_date",
                "op_opportunity",
                "industry",
                "region_n",
                "account",
                "ca_campaign",
                "customer_type",
                "own_owner",
                "product_code",
                "price",
                "quantity",
                "value",
                "estimated_close",
                "created_on",
            )
        ],
    ]
)

EXPORT_STAGE_SCHEMA = T.StructType(
    [T.StructField("dt_date", _S), T.StructField("op_opportunity", _S), T.StructField("sg_stage", _S)]
)

_NO_HEADERS: Mapping[str, str] = {}
_MONEY = T.DecimalType(18, 2)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("row_label", T.LongType()),
        T.StructField("upload_date", T.DateType()),
        T.StructField("opportunity_name", _S),
        T.StructField("customer", _S),
        T.StructField("industry", _S),
        T.StructField("region", _S),
        T.StructField("campaign", _S),
        T.StructField("customer_type", _S),
        T.StructField("owner", _S),
        T.StructField("stage", _S),
        T.StructField("product", _S),
        T.StructField("price", _MONEY),
        T.StructField("amount", _MONEY),
        T.StructField("volume", _MONEY),
        T.StructField("expected_closing", T.IntegerType()),
        T.StructField("created", T.DateType()),
        T.StructField("last_stage", _S),
    ]
)

STAGE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("opportunity_name", _S),
        T.StructField("stage", _S),
        T.StructField("owner", _S),
        T.StructField("industry", _S),
        T.StructField("region", _S),
        T.StructField("volume", _MONEY),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

PRICE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("list_pos", T.IntegerType()),
        T.StructField("product_code", _S),
        T.StructField("product_name", _S),
        T.StructField("list_price", _MONEY),
        T.StructField("currency", _S),
        T.StructField("valid_from", T.DateType()),
    ]
)

TIER_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("tier", _S),
        T.StructField("attribute", _S),
        T.StructField("member", _S),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str, sep: str = ",", headers: Mapping[str, str] = _NO_HEADERS) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        rows = read_by_header(spark, path, {field.name: headers.get(field.name, field.name) for field in schema}, sep)
        return rows.select(*[F.col(field.name).cast(field.dataType) for field in schema])
    raise ValueError(f"unsupported format {fmt!r}")


def read_export_files(spark: SparkSession, path: str, file_name: str = r"([^/]*)$") -> DataFrame:
    """The CRM's own weekly export files: ``;``-separated text with the CRM's headers, in any order.

    Returns all values as text, and ``source_file``, the part of a file's path that the
    pattern ``file_name`` marks. Columns with other headers are ignored.
    """
    rows = read_by_header(spark, path, config.EXPORT_HEADERS, sep=";")
    return rows.select(F.regexp_extract("file", file_name, 1).alias("source_file"), *config.EXPORT_HEADERS)


def read_export_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw export lines, every business value as text."""
    return _read(spark, path, EXPORT_LINE_SCHEMA, fmt, sep=";")


def read_export_stages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The export's stage file: upload-date text, opportunity id and stage label."""
    return _read(spark, path, EXPORT_STAGE_SCHEMA, fmt, sep=";")


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet", labelled: bool = True) -> DataFrame:
    """Weekly snapshot lines in canonical form, with their leading row label.

    With ``labelled=False``, the row label of a CSV file is its column without a header.
    """
    return _read(spark, path, SNAPSHOT_SCHEMA, fmt, headers=_NO_HEADERS if labelled else {"row_label": ""})


def read_stage_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, STAGE_EVENT_SCHEMA, fmt, sep=",")


def read_price_list(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, PRICE_LIST_SCHEMA, fmt, sep=",")


def read_tier_rules(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, TIER_RULE_SCHEMA, fmt, sep=",")
