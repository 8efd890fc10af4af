"""Decoding raw record lines: JSON objects, XML elements, delimited fields and key,value payloads.

Each decoder is a column expression or a DataFrame-to-DataFrame function evaluated by the
JVM. Numbers are read strictly (see :mod:`quarry.functions.numbers`): a field becomes a
number only when all of it is one, so dirty values become null instead of failing a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import strict_int

# ------------------------------------------------------------------------------ JSON


def json_field(record: Column | str, name: str) -> Column:
    """The decoded text of top-level field ``name`` of a JSON object, null if absent."""
    record = F.col(record) if isinstance(record, str) else record
    return F.get_json_object(record, f"$['{name}']")


def infer_json_schema(records: DataFrame, column: str, fields: Sequence[str] | None = None) -> T.StructType:
    """The merged schema of the JSON objects in ``column``, or of the named ``fields`` only.

    Every task merges the schemas of its own records (``schema_of_variant_agg``), and only the merged result reaches the
    driver. Named fields are returned in the order given, as text if no record has them. Without names a second
    aggregation finds the position of each field: scalar fields come first and nested ones (arrays, objects) after them;
    within each group they keep the order in which they appear in the records, ties going by name.
    """
    parsed = (records.select(F.try_parse_json(F.col(column)).alias("v"), F.col(column).alias("j"))
              .where(F.schema_of_variant("v").startswith("OBJECT<")))  # other records have no fields
    ddl = parsed.agg(F.schema_of_variant_agg("v")).first()[0]
    known = (ddl or "").startswith("OBJECT<")
    merged = T.DataType.fromDDL(ddl.replace("OBJECT<", "STRUCT<")) if known else T.StructType([])
    if fields is not None:
        found = {f.name: _void_to_string(f.dataType) for f in merged.fields}
        return T.StructType([T.StructField(name, found.get(name, T.StringType())) for name in fields])
    if not known:
        return merged
    positions = (parsed.where(F.col("v").isNotNull())
                 .select(F.posexplode(F.json_object_keys("j")).alias("pos", "name"))
                 .groupBy("name").agg(F.min("pos").alias("pos")))
    order = {r["name"]: (r["pos"], r["name"]) for r in positions.collect()}
    nested = (T.ArrayType, T.StructType, T.MapType)
    fields = sorted(merged.fields, key=lambda f: (isinstance(f.dataType, nested),) + order.get(f.name, (1 << 30, f.name)))
    return T.StructType([T.StructField(f.name, _void_to_string(f.dataType), True) for f in fields])


def _void_to_string(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.NullType):
        return T.StringType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_void_to_string(dtype.elementType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _void_to_string(f.dataType), True) for f in dtype.fields])
    return dtype


def parse_json_records(records: DataFrame, id_col: str, column: str, schema: T.StructType) -> DataFrame:
    """The id column, then every field of ``schema`` parsed from the JSON text."""
    parsed = records.select(F.col(id_col), F.from_json(F.col(column), schema).alias("_r"))
    return parsed.select(id_col, *[F.col("_r").getField(f.name).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------------------ XML elements

# A name="value" attribute. Values hold no raw quotes and are consumed with their name, so text
# inside a value is never taken for an attribute.
XML_ATTRIBUTE = r'\s([^\s="/<>]+)="([^"]*)"'


def xml_row_attributes(line: Column | str) -> Column:
    """Attribute map of a one-line ``<row .../>`` element, the last of a repeated name winning.

    Lines that are not such an element give null.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(line, r"^\s+|\s+\z", "")
    is_row = trimmed.startswith("<row ") & trimmed.endswith("/>")
    names = F.regexp_extract_all(line, F.lit(XML_ATTRIBUTE), 1)
    values = F.regexp_extract_all(line, F.lit(XML_ATTRIBUTE), 2)
    pairs = F.arrays_zip(names.alias("name"), values.alias("value"))
    last = F.filter(pairs, lambda p, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), p["name"]))
    plain = F.size(F.array_distinct(names)) == F.size(names)
    return F.when(is_row & plain, F.map_from_arrays(names, values)).when(is_row, F.map_from_entries(last))


# ------------------------------------------------------------------------------ delimited fields


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (from 1) of a split, null when absent."""
    return F.get(parts, position - 1)


def digits_int(text: Column, type_name: str = "int") -> Column:
    """Unsigned decimal digits within the type's range, else null."""
    return strict_int(text, signed=False, type_name=type_name)


# ------------------------------------------------------------------------------ key,value payloads

# A key without commas, one comma, then an optional minus, digits, and an optional fraction.
PAIR_PATTERN = r"^([^,]+),(-?[0-9]+(\.[0-9]+)?)\z"


def parse_pairs(messages: DataFrame, id_col: str = "msg_id", payload_col: str = "payload") -> DataFrame:
    """``(id, key, value)`` for well-formed ``key,value`` payloads; other payloads are dropped."""
    payload = F.col(payload_col)
    return (messages.where(payload.rlike(PAIR_PATTERN))
            .select(F.col(id_col), F.regexp_extract(payload, PAIR_PATTERN, 1).alias("key"),
                    F.regexp_extract(payload, PAIR_PATTERN, 2).try_cast("double").alias("value")))
