"""Typed loads of header CSV files into raw tables.

A raw table is replaced in full from its CSV file: the file is read with the
declared column types (ISO dates, ``TRUE``/``FALSE`` booleans, ``NULL`` for a
missing value), string widths are enforced, and the rows are written as a new
version of the table. A malformed value or an over-long string fails the load,
so a table is never replaced by partial data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.schemas import RawSchema
from scorebook.sources.storage import ReportStore


def read_typed_csv(spark: SparkSession, path: str, schema: RawSchema) -> DataFrame:
    """Read header CSV file(s) at ``path`` with the declared types; fail on malformed rows."""
    return (spark.read.schema(schema.struct)
            .option("header", True)
            .option("nullValue", "NULL")
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path))


def conform_schema(df: DataFrame, schema: RawSchema) -> DataFrame:
    """Columns in declared order and types; a string over its width raises an error."""
    exprs = []
    for c in schema.columns:
        typed = f"CAST(`{c.name}` AS {schema.struct[c.name].dataType.simpleString()})"
        if c.width:
            typed = (f"CASE WHEN char_length(`{c.name}`) > {c.width} THEN "
                     f"raise_error(concat('{schema.table}.{c.name} longer than {c.width} characters: ', "
                     f"`{c.name}`)) ELSE {typed} END")
        exprs.append(f"{typed} AS `{c.name}`")
    return df.selectExpr(*exprs)


def load_raw_table(spark: SparkSession, csv_path: str, schema: RawSchema,
                   store: ReportStore) -> DataFrame:
    """Replace raw table ``schema.table`` in ``store`` with the typed rows of ``csv_path``."""
    store.write(conform_schema(read_typed_csv(spark, csv_path, schema), schema), schema.table)
    store.publish(schema.table)
    return scan_table(store, schema.table)


def scan_table(store: ReportStore, name: str) -> DataFrame:
    """The current version of a stored relation."""
    return store.read(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV in the same conventions the typed reader expects."""
    (df.write.mode("errorifexists").option("header", True).option("nullValue", "NULL")
     .option("dateFormat", "yyyy-MM-dd").csv(path))
