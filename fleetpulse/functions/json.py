"""JSON message payloads: decode with a fixed schema, encode rows as values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writing: timestamps as UTC with milliseconds and a trailing Z.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}
# Reading: Spark's ISO-8601 parser (any fraction digits, offsets); times without
# an offset are read as UTC. Only standard JSON is accepted.
DECODE_OPTIONS = {"timeZone": "UTC", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# JSON number kinds a VARIANT reports for whole numbers.
_WHOLE_NUMBERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def decode_values(messages: DataFrame, schema: T.StructType, keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """Parse each message value as UTF-8 JSON with a fixed schema.

    A missing, null or mistyped field is NULL on its own ("12" or 12.5 for an
    integer, 5 for a text or a time); names match case-sensitively and extra fields
    are ignored. A NULL, empty or malformed value, or one with anything
    after the object, gives NULL in every field. ``keep`` names message columns
    (such as ``partition`` and ``offset``) carried next to the decoded fields.

    Spark's ``from_json`` turns a number in a text or time field into a value.
    Messages that may hold one are rare and found by a pattern; those alone are
    parsed into a VARIANT, which knows the type of every field, at a higher cost.
    """
    text = F.col(value_col).cast("string")
    # As the only element of an array, an object followed by anything is malformed or not alone.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.from_json(listed, T.ArrayType(schema), DECODE_OPTIONS)
    quoted = [f.name for f in schema.fields if isinstance(f.dataType, (T.StringType, T.TimestampType))]
    unquoted = rf'\\|"({"|".join(quoted)})"\s*:\s*[^"\sn]' if quoted else "^$"
    rows = F.when(text.rlike(unquoted), F.array(_typed_row(F.try_parse_json(listed), schema))).otherwise(parsed)
    # Filters on the fields aren't moved below explode, so each message is parsed once, not once for each use of a field.
    decoded = messages.select(*keep, F.explode(F.array(rows)).alias("_m"))
    return decoded.select(*keep, *[F.when(F.size("_m") == 1, F.col("_m")[0][f.name]).alias(f.name) for f in schema.fields])


def _typed_field(item: Column, data_type: T.DataType) -> Column:
    kind = F.schema_of_variant(item)
    if isinstance(data_type, T.StringType):
        return F.when(kind == "STRING", F.variant_get(item, "$", "string"))
    if isinstance(data_type, T.TimestampType):
        return F.when(kind == "STRING", F.try_to_timestamp(F.variant_get(item, "$", "string")))
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.when(kind.isin(*_WHOLE_NUMBERS), F.try_variant_get(item, "$", data_type.simpleString()))
    if isinstance(data_type, T.DoubleType):
        return F.when(~kind.isin("STRING", "BOOLEAN", "VOID") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY"),
                      F.try_variant_get(item, "$", "double"))
    raise TypeError(f"cannot decode {data_type.simpleString()}")


def _typed_row(listed: Column, schema: T.StructType) -> Column:
    item = F.variant_get(listed, "$[0]", "variant")
    alone = F.schema_of_variant(item).startswith("OBJECT") & F.variant_get(listed, "$[1]", "variant").isNull()
    fields = [_typed_field(F.variant_get(item, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in schema.fields]
    return F.when(alone, F.struct(*fields))


def json_value(columns: Iterable[str]) -> Column:
    """The named columns as one JSON object: NULL fields omitted, times in ms UTC."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def encode_rows(rows: DataFrame, key: Column | str | None, columns: Sequence[str] | None = None) -> DataFrame:
    """Keyed messages ``(key string, value string)`` with the row as JSON value."""
    columns = list(columns or rows.columns)
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return rows.select(key_col.cast("string").alias("key"), json_value(columns).alias("value"))
