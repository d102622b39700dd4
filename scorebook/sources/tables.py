"""Reading the input tables.

Every input is a Parquet dataset named ``<name>.parquet`` inside one folder.
Reads are lazy: column pruning and filters reach the Parquet scan through
Catalyst, so a query that touches two columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENTS = "incident_reports"
MATCHES = "match_results"
PLAYER_STATS = "player_match_stats"
CSV_DROPS = "csv_drops"
CHECK_RULES = "check_rules"
DATASET_TAGS = "dataset_tags"

RAW_TABLES = (INCIDENTS, MATCHES, PLAYER_STATS)


# Stored schemas of the tables this package reads. Passing them to the reader
# skips reading file footers to infer them.
STORED_SCHEMAS = {
    CSV_DROPS: "file_path STRING, source STRING, line_no INT, received_at TIMESTAMP, line STRING",
    CHECK_RULES: ("rule_id BIGINT, relation STRING, column_name STRING, check_name STRING, "
                  "accepted_values ARRAY<STRING>, parent_relation STRING, parent_column STRING"),
    DATASET_TAGS: "dataset STRING, layer STRING, tags ARRAY<STRING>, upstream ARRAY<STRING>",
}


def _stored_schema(name: str) -> T.StructType | str | None:
    from scorebook.sources.schemas import SCHEMA_BY_TABLE
    if name in SCHEMA_BY_TABLE:
        return SCHEMA_BY_TABLE[name].struct
    return STORED_SCHEMAS.get(name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored under ``root`` (with its stored schema when known)."""
    schema = _stored_schema(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))
