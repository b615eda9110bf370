"""Generic typed readers for delimited text: fields picked by position.

``read_whitespace_table``, ``read_comma_table`` and ``read_tab_table`` turn a
line source (raw text files or a landed line table) into a typed table from a
DDL schema such as ``"phone string, up_flow int, down_flow int"``: the i-th
schema column is the i-th field. A line is valid when it has at least as many
fields as the schema has required columns and every present field converts:

* ``int`` and ``bigint`` accept only ASCII ``[+-]?[0-9]+`` within range;
* ``double`` and ``float`` accept a decimal number with optional sign,
  fraction and exponent, or ``NaN``/``Infinity``/``-Infinity``, after
  removing control characters and spaces around the field;
* ``timestamp_ntz`` accepts ``yyyy-MM-ddTHH:mm:ss`` (otherwise null, never
  invalid);
* ``string`` takes the field as it is.

Columns named in ``optional`` may be missing (null). Further fields are
ignored. The readers return valid rows once per ``(file_name, byte_offset)``
with the origin columns first; ``parse_table`` keeps every line with its
``reason``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from millrace.functions.text import (
    field,
    is_double_text,
    is_int32_text,
    local_datetime,
    split_keep_inner,
    split_whitespace,
    strict_trim,
    strip_bom,
)
from millrace.sources.lines import read_lines
from millrace.sources.rules import ORIGIN, SALES_FILE_PREFIX, file_path, valid_rows

INT64_TEXT = "^[+-]?[0-9]+\\z"


def _schema(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def _convert(value: Column, type_name: str) -> tuple[Column, Column | None]:
    """(typed value, validity) of one field; validity None means always valid."""
    if type_name == "int":
        return value.try_cast("int"), is_int32_text(value)
    if type_name == "bigint":
        ok = F.coalesce(value.rlike(INT64_TEXT) & value.try_cast("long").isNotNull(), F.lit(False))
        return value.try_cast("long"), ok
    if type_name in ("double", "float"):
        trimmed = strict_trim(value)
        return trimmed.try_cast(type_name), is_double_text(trimmed)
    if type_name == "timestamp_ntz":
        return local_datetime(value), None
    if type_name == "string":
        return value, None
    raise ValueError(f"unsupported column type {type_name!r}")


def parse_table(lines: DataFrame, fields: Column, schema: str | StructType,
                optional: Sequence[str] = (), blank: Column | None = None) -> DataFrame:
    """Typed columns from split ``fields`` plus ``reason_code``/``reason``."""
    struct = _schema(schema)
    parts = lines.withColumn("_f", fields)
    f = F.col("_f")
    required = sum(1 for c in struct.fields if c.name not in optional)
    codes = [(blank if blank is not None else F.lit(False), "blank line"),
             (F.size(f) < required, f"fewer than {required} fields")]
    columns = []
    for position, column in enumerate(struct.fields, start=1):
        value = field(f, position)
        typed, ok = _convert(value, column.dataType.simpleString())
        columns.append(typed.alias(column.name))
        if ok is not None:
            present = value.isNotNull()
            codes.append((present & ~ok, f"{column.name} is not a valid {column.dataType.simpleString()}"))
    code, label = None, None
    for number, (failed, text) in enumerate(codes, start=1):
        code = F.when(failed, F.lit(number)) if code is None else code.when(failed, F.lit(number))
        label = F.when(failed, F.lit(text)) if label is None else label.when(failed, F.lit(text))
    return parts.select(*file_path(parts), *ORIGIN, "line", *columns, code.otherwise(F.lit(0)).alias("reason_code"),
                        label.alias("reason"))


def _valid(parsed: DataFrame, schema: str | StructType) -> DataFrame:
    return valid_rows(parsed, ORIGIN + [c.name for c in _schema(schema).fields])


def read_whitespace_table(spark: SparkSession, path: str, schema: str | StructType,
                          optional: Sequence[str] = ()) -> DataFrame:
    """Whitespace-separated text as a typed table.

    The line loses one leading byte-order mark and control characters and
    spaces at both ends, then splits on runs of space, tab, CR, LF, VT or FF.
    """
    body = strict_trim(strip_bom(F.col("line")))
    lines = read_lines(spark, path).withColumn("_body", body)
    parsed = parse_table(lines, split_whitespace(F.col("_body")), schema, optional,
                         F.col("_body") == "")
    return _valid(parsed, schema)


def read_comma_table(spark: SparkSession, path: str, schema: str | StructType,
                     optional: Sequence[str] = ()) -> DataFrame:
    """Comma-separated text as a typed table: no trimming and no quoting.

    Ids keep leading spaces, quotes and case; trailing empty fields are dropped.
    """
    lines = read_lines(spark, path)
    parsed = parse_table(lines, split_keep_inner(F.col("line"), ","), schema, optional,
                         F.col("line") == "")
    return _valid(parsed, schema)


def read_tab_table(spark: SparkSession, path: str, schema: str | StructType,
                   optional: Sequence[str] = (), lines: DataFrame | None = None) -> DataFrame:
    """Tab-separated text as a typed table.

    The line is trimmed of control characters and spaces, then split on every
    tab, so inner fields may be empty or hold spaces. ``lines`` may supply an
    already read (for example file-filtered) line source instead of ``path``.
    """
    source = lines if lines is not None else read_lines(spark, path)
    body = strict_trim(F.col("line"))
    source = source.withColumn("_body", body)
    parsed = parse_table(source, split_keep_inner(F.col("_body"), "\t"), schema, optional,
                         F.col("_body") == "")
    return _valid(parsed, schema)


def split_by_file_name(lines: DataFrame, prefix: str = SALES_FILE_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Lines of files whose base name starts with ``prefix`` (case-sensitive), and the rest."""
    matching = F.col("file_name").startswith(prefix)
    return lines.where(matching), lines.where(~matching)
