"""Plumbing shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.session import fresh_workspace

# Rows whose texts a Python task holds as Python objects at one time.
SLICE = 256


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` without the columns that would clash with an operator's own ``names``."""
    taken = {n.lower() for n in names}
    return rows.drop(*[c for c in rows.columns if c.lower() in taken])


def stored(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back.

    Cuts the lineage at a table that outlives any executor. ``options`` are those
    of the Parquet writer.
    """
    path = fresh_workspace(rows.sparkSession, label)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def add_text_columns(rows: DataFrame, text: str, fields: str,
                     start: Callable[[], Callable[[list[bytes]], list[list]]]) -> DataFrame:
    """``rows`` with the columns ``fields`` computed in Python from the column ``text``.

    ``start`` runs once in each task. It returns a function from a list of UTF-8
    texts (NULL: empty) to one list of values per field. Columns of ``rows`` with
    the name of a field are replaced.
    """
    added = T.StructType.fromDDL(fields)
    rows = without(rows, *added.names)
    schema = T.StructType([*rows.schema.fields, *added.fields])
    kinds = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                values = part.column(text).cast(pa.binary()).to_pylist()
                columns = compute([v or b"" for v in values])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(c, k.type) for c, k in zip(columns, kinds))],
                    names=schema.names)

    return rows.mapInArrow(run, schema)
