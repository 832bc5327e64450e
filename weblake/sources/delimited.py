"""Delimited text read the way warehouse text tables read it.

* One trailing CR is dropped, then the line is split at every separator;
  quotes mean nothing.
* Field k fills column k; missing fields are NULL, extra fields are ignored.
* A field that is exactly ``\\N`` is NULL; string fields keep their text, so
  an empty field is the empty string.
* Integers must be an optional ``-`` and decimal digits that fit the type,
  dates ``yyyy-MM-dd`` naming a real day; anything else is NULL.

All of it is built-in column expressions (no CSV parser), so malformed lines
never fail a job and the read stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.functions.weblog import java_regex_quote

NULL_MARK = "\\N"
_INTEGER = r"^-?\d+\z"
_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def parse_schema(spark: SparkSession, schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def typed_field(raw: Column, dtype: T.DataType) -> Column:
    """One delimited field as ``dtype`` (NULL when it does not read as one)."""
    value = F.when(raw != F.lit(NULL_MARK), raw)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(value.rlike(_INTEGER), value.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(value.rlike(_DATE), F.try_to_date(value, "yyyy-MM-dd"))
    return value.try_cast(dtype)


def split_fields(line: Column, sep: str) -> Column:
    body = F.regexp_replace(line, r"\r\z", "")
    return F.split(body, java_regex_quote(sep), -1)


def delimited_columns(line: Column, schema: T.StructType, sep: str = ",") -> list[Column]:
    fields = split_fields(line, sep)
    return [typed_field(F.get(fields, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def read_delimited(
    lines: DataFrame, schema: str | T.StructType, sep: str = ",", line: str = "line", keep: list[str] = ()
) -> DataFrame:
    """Typed rows of delimited text lines, one per input line."""
    st = parse_schema(lines.sparkSession, schema)
    fields = split_fields(F.col(line), sep)
    staged = lines.select(*keep, fields.alias("_f"))
    cols = [typed_field(F.get(F.col("_f"), i), f.dataType).alias(f.name) for i, f in enumerate(st.fields)]
    return staged.select(*keep, *cols)
