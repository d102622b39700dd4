"""Typed parsing of delivered CSV lines.

``csv_drops`` holds one row per text line of a delivered file. A delivery is
one (file_path, received_at); its line 1 is the header. Every data line is
checked against the declared schema of its source and either becomes a typed
row or is rejected with the first reason it fails:

    header       the delivery's header is not exactly the declared one
    field_count  the line does not split into the declared number of fields
    type         a field does not parse as its declared type
    width        a string is longer than its declared width

Fields are split on commas without quoting; ``NULL`` or an empty field is a
missing value; values are not trimmed. All tests are built-in column
expressions, so parsing runs inside whole-stage code generation.

Data lines meet their header through an equi-join on the delivery key. Headers
are one row per delivery, so adaptive execution broadcasts them when they are
small and otherwise splits a skewed delivery (one very large file) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.sources.schemas import RAW_SCHEMAS, RawSchema

DELIVERY = ["file_path", "received_at"]
# A delivery holds the lines of one source.
SOURCE_DELIVERY = ["source", *DELIVERY]
LINE_KEYS = ["file_path", "received_at", "line_no"]

# Accepted spellings, anchored at both ends of the field (SQL string literals).
_DATE = r"'\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z'"
_INT = r"'\\A[+-]?[0-9]+\\z'"
_DECIMAL = r"'\\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z'"

# One trailing carriage return dropped from a line.
_CLEAN_LINE = "CASE WHEN endswith(line, '\\r') THEN substr(line, 1, length(line) - 1) ELSE line END"


def delivery_headers(drops: DataFrame) -> DataFrame:
    """(source, file_path, received_at, header): the cleaned line 1 of each delivery.

    One trailing carriage return and one leading byte-order mark (U+FEFF) are dropped.
    """
    return (drops.where("line_no = 1")
            .selectExpr(*SOURCE_DELIVERY, f"{_CLEAN_LINE} AS t")
            .selectExpr(*SOURCE_DELIVERY, "CASE WHEN startswith(t, '\\uFEFF') THEN substr(t, 2) ELSE t END AS header")
            .dropDuplicates(SOURCE_DELIVERY))


def data_lines(drops: DataFrame) -> DataFrame:
    """Non-blank lines after line 1, with the cleaned text as ``text``."""
    return (drops.where("line_no > 1")
            .selectExpr("*", f"{_CLEAN_LINE} AS text")
            .where("text != ''"))


def headed_lines(drops: DataFrame) -> DataFrame:
    """The data lines of ``drops`` with the ``header`` of their delivery, NULL when it has none."""
    return data_lines(drops).join(delivery_headers(drops), SOURCE_DELIVERY, "left")


def _missing(field: int) -> str:
    return f"(_r{field} IS NULL OR _r{field} = 'NULL' OR _r{field} = '')"


def _typed(raw: str, kind: str) -> str:
    """SQL for the parsed value of a non-missing field, NULL when it does not parse."""
    if kind == "string":
        return raw
    if kind == "date":
        return f"CASE WHEN {raw} RLIKE {_DATE} THEN try_to_date({raw}, 'yyyy-MM-dd') END"
    if kind == "int":
        return f"CASE WHEN {raw} RLIKE {_INT} THEN try_cast({raw} AS INT) END"
    if kind == "double":
        return f"CASE WHEN {raw} RLIKE {_DECIMAL} THEN try_cast({raw} AS DOUBLE) END"
    if kind == "boolean":
        return f"CASE lower({raw}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise ValueError(kind)


def _reason(schema: RawSchema, values: list[str]) -> str:
    """SQL for the first test that a line of ``schema`` fails; ``values`` are its parsed fields."""
    bad_type = " OR ".join(f"(NOT {_missing(i)} AND {values[i]} IS NULL)"
                           for i, c in enumerate(schema.columns) if c.kind != "string") or "false"
    too_wide = " OR ".join(f"(NOT {_missing(i)} AND char_length(_r{i}) > {c.width})"
                           for i, c in enumerate(schema.columns) if c.width) or "false"
    return (f"CASE WHEN header IS NULL OR header != '{schema.header}' THEN 'header' "
            f"WHEN size(_f) != {len(schema.columns)} THEN 'field_count' "
            f"WHEN {bad_type} THEN 'type' WHEN {too_wide} THEN 'width' END")


def _split_fields(lines: DataFrame, count: int) -> DataFrame:
    return lines.selectExpr("*", "split(text, ',', -1) AS _f").selectExpr(
        "*", *[f"get(_f, {i}) AS _r{i}" for i in range(count)])


def judged_lines(lines: DataFrame) -> DataFrame:
    """Headed ``lines`` with the ``reason`` for which each one is rejected, of all sources in one pass.

    It is NULL for valid lines. Lines that have their reason already stay as they are.
    """
    if "reason" in lines.columns:
        return lines
    cases = " ".join(
        f"WHEN '{s.source}' THEN {_reason(s, [_typed(f'_r{i}', c.kind) for i, c in enumerate(s.columns)])}"
        for s in RAW_SCHEMAS)
    return (_split_fields(lines, max(len(s.columns) for s in RAW_SCHEMAS))
            .selectExpr(*lines.columns, f"CASE source {cases} END AS reason"))


def valid_lines(lines: DataFrame, schema: RawSchema) -> DataFrame:
    """Typed rows of the valid ones among headed ``lines``, plus file_path, line_no and received_at."""
    columns = schema.columns
    own = lines.where(F.col("source") == schema.source)
    typed = _split_fields(own, len(columns)).selectExpr("*", *[
        f"CASE WHEN NOT {_missing(i)} THEN {_typed(f'_r{i}', c.kind)} END AS {c.name}"
        for i, c in enumerate(columns)])
    reason = "reason" if "reason" in lines.columns else _reason(schema, schema.names)
    return typed.where(f"{reason} IS NULL").select(*schema.names, "file_path", "line_no", "received_at")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """(source, file_path, received_at, line_no, reason, line) for the others, of all sources in one pass."""
    return judged_lines(lines).where("reason IS NOT NULL").select("source", *DELIVERY, "line_no", "reason", "line")


def valid_rows(drops: DataFrame, schema: RawSchema) -> DataFrame:
    """Typed rows of the valid delivered lines of ``schema``'s source."""
    return valid_lines(headed_lines(drops.where(F.col("source") == schema.source)), schema)


def rejected_lines(drops: DataFrame) -> DataFrame:
    """Every delivered data line that no load takes, with its reason."""
    return invalid_lines(headed_lines(drops))
