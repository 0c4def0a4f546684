"""Reading the service's tables with their declared schemas.

Each table is read with only its declared columns, so Parquet column pruning
and filter pushdown reach the scan. A declared column that is missing or has
another type fails the read, naming the column; extra columns are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FILE_HASHES = _schema(
    ("obs_id", LongType()),
    ("sha256", StringType()),
    ("digest", StringType()),
    ("file_size", LongType()),
    ("file_type", StringType()),
    ("feed_id", IntegerType()),
    ("first_seen", TimestampType()),
    ("ingested_at", TimestampType()),
    ("verdict", StringType()),
    ("family_tag", StringType()),
)

LOOKUP_REQUESTS = _schema(
    ("request_id", LongType()),
    ("batch_id", LongType()),
    ("digest", StringType()),
    ("requested_by", StringType()),
    ("requested_at", TimestampType()),
    ("note", StringType()),
)

INDEX_CHANGES = _schema(
    ("change_id", LongType()),
    ("obs_id", LongType()),
    ("op", StringType()),
    ("digest", StringType()),
    ("sha256", StringType()),
    ("changed_at", TimestampType()),
    ("reason", StringType()),
)

FILE_BLOBS = _schema(
    ("blob_id", LongType()),
    ("sha256", StringType()),
    ("file_name", StringType()),
    ("content", BinaryType()),
    ("feed_id", IntegerType()),
    ("received_at", TimestampType()),
)

WATCHLIST = _schema(
    ("watch_id", IntegerType()),
    ("digest", StringType()),
    ("family_tag", StringType()),
    ("severity", IntegerType()),
    ("active", BooleanType()),
    ("added_at", TimestampType()),
    ("added_by", StringType()),
)

SOURCE_FEEDS = _schema(
    ("feed_id", IntegerType()),
    ("feed_name", StringType()),
    ("feed_kind", StringType()),
    ("trust_level", IntegerType()),
    ("sha_upper", BooleanType()),
)

DOCUMENTS = _schema(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

ANSWER_LOG = _schema(
    ("answer_id", LongType()),
    ("request_id", LongType()),
    ("answered_at", TimestampType()),
    ("worker", StringType()),
)

RELEASE_BUILDS = _schema(
    ("build_id", LongType()),
    ("product", StringType()),
    ("build_no", IntegerType()),
    ("digest", StringType()),
    ("added_at", TimestampType()),
    ("withdrawn_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "file_hashes": FILE_HASHES,
    "lookup_requests": LOOKUP_REQUESTS,
    "index_changes": INDEX_CHANGES,
    "file_blobs": FILE_BLOBS,
    "watchlist": WATCHLIST,
    "source_feeds": SOURCE_FEEDS,
    "documents": DOCUMENTS,
    "answer_log": ANSWER_LOG,
    "release_builds": RELEASE_BUILDS,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: StructType, table: str) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: declared column '{field.name}' is missing")
        # Timestamps without a zone read the same instants under a UTC session.
        got = actual[field.name]
        if got != field.dataType and not (
            field.dataType == TimestampType() and got.typeName() == "timestamp_ntz"
        ):
            raise SchemaMismatch(
                f"{table}: column '{field.name}' is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def declared(raw: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name``, as it was read from any source.

    The schema is checked first (no data is read), so a missing or retyped
    column fails before any job runs.
    """
    check_schema(raw, SCHEMAS[name], name)
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` stored at ``path`` and project its declared columns."""
    return declared(spark.read.parquet(path), name)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` files."""
    return read_table(spark, table_path(tables_dir, name), name)


def scan_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report row, unchanged, with the declared report schema."""
    return load(spark, tables_dir, "file_hashes")
