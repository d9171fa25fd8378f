"""Strict, lossless decoding of JSON records.

``from_json`` alone is too permissive to quarantine bad records and too lossy for monetary
values: it partially parses truncated records, ignores text after the closing brace, coerces
objects to strings, and converts ``10.50`` to a double first even when the field is a string.

Typical records are parsed once. Only edge cases are parsed again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from weirhouse.functions import with_optimizer_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

_EXPONENT = r"[eE][+-]?\d++"
_FLOAT_LITERAL = (
    rf"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:{_EXPONENT})?|{_EXPONENT})|-0)(?=\s*+[,}}\]])"
)
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Match from the end of the previous match to the next float literal, skipping strings and other numbers.
_UP_TO_FLOAT_LITERAL = rf'\G((?:{_STRING_LITERAL}|[^"\d-]++|(?!{_FLOAT_LITERAL})[-+.\deE]++)*+)({_FLOAT_LITERAL})'
_STRING_MAP_TYPE = MapType(StringType(), StringType())


def quote_float_literals(text: Column) -> Column:
    """Quote field values such as ``10.50`` or ``1e3`` to preserve their exact representation."""
    quoted = F.regexp_replace(text, _UP_TO_FLOAT_LITERAL, '$1"$2"')
    return F.when(text.rlike(rf":\s*+{_FLOAT_LITERAL}"), quoted).otherwise(text)


def with_json_object(
    df: DataFrame,
    input_col: str,
    fields_ddl: str,
    output_col: str,
    raw: Sequence[str] = (),
) -> DataFrame:
    """Parse the JSON in ``input_col`` into a struct ``output_col`` with schema ``fields_ddl``.

    The struct is null unless the input is exactly one well-formed object. A missing
    field or a type mismatch nulls only that field. An object or array is accepted
    as a string only in ``raw`` fields, array elements and map values, where it is
    kept as JSON text for later decoding.
    """
    text, result = F.col(input_col), F.col(output_col)
    # Wrap the input in two hash-based sentinels that it cannot forge. Both end up in the same
    # three-element array only if the input is a single complete JSON value.
    sentinel = F.xxhash64(text)
    sentinel_json = F.concat(F.lit('{"_seal":'), sentinel.cast("string"), F.lit("}"))
    elements_json = F.concat(
        sentinel_json, F.lit(","), quote_float_literals(text), F.lit(","), sentinel_json
    )
    envelope = F.concat(F.lit('{"all":['), elements_json, F.lit('],"whole":true}'))
    schema = (
        f"all array<struct<{fields_ddl}, _seal bigint>>, whole boolean, flawed string"
    )
    parsed_df = df.withColumn(
        output_col,
        with_optimizer_barrier(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
    )
    # A corrupt record has either a type mismatch or a syntax error; reparse to tell them apart.
    is_well_formed = F.when(result["flawed"].isNull(), result["whole"]).otherwise(
        F.from_json(envelope, "whole boolean", _STRICT_JSON_OPTIONS)["whole"]
    )
    first, value, last = (F.get(result["all"], index) for index in range(3))
    has_sentinels = (
        (F.size(result["all"]) == 3)
        & (first["_seal"] == sentinel)
        & (last["_seal"] == sentinel)
    )
    validated_df = parsed_df.withColumn(
        output_col,
        with_optimizer_barrier(F.when(is_well_formed & has_sentinels, value)),
    )
    fixed = _fix_container_fields(output_col, text, fields_ddl, raw)
    return validated_df.withColumn(
        output_col,
        with_optimizer_barrier(F.coalesce(fixed, result.dropFields("_seal"))),
    )


def decode_json_table(
    df: DataFrame,
    input_col: str,
    fields_ddl: str,
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace the JSON column ``input_col`` with its parsed fields and add ``derived_cols``.

    Records that are not well-formed objects are dropped.
    """
    parsed_df = with_json_object(df, input_col, fields_ddl, "_object").filter(
        "_object IS NOT NULL"
    )
    passthrough_cols = [column for column in df.columns if column != input_col]
    return parsed_df.select(*passthrough_cols, "_object.*").withColumns(
        dict(derived_cols or {})
    )


def _to_variant_schema(schema: StructType) -> str:
    """Return ``schema`` as DDL with variant leaf fields, which expose each value's JSON type."""
    field_types = (
        (
            _to_variant_schema(field.dataType)
            if isinstance(field.dataType, StructType)
            else "variant"
        )
        for field in schema
    )
    return f"struct<{', '.join(f'`{name}` {data_type}' for name, data_type in zip(schema.names, field_types))}>"


def _fix_container_fields(
    struct_col: str, text: Column, fields_ddl: str, raw: Sequence[str]
) -> Column:
    """Null string fields holding an object or array, and preserve numbers nested in map values.

    Return null in the common case where no string value starts with ``{`` or ``[``.
    """
    schema = StructType.fromDDL(fields_ddl)
    # Pass floats through the parser as strings, prefixed with a marker the input cannot contain.
    marker = F.md5(text)
    marked_json = F.regexp_replace(
        text, _UP_TO_FLOAT_LITERAL, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    reparsed = F.struct(
        F.from_json(text, _to_variant_schema(schema)).alias("kinds"),
        F.from_json(marked_json, fields_ddl).alias("exact"),
        F.concat(F.lit('"?'), marker, F.lit('([^"]*+)"?')).alias("number"),
    )

    def build_fix_sql(path: str, data_type: DataType) -> str:
        field_ref = f"`{struct_col}`{path}"
        if isinstance(data_type, StructType):
            struct_args = (
                f"'{name}', {build_fix_sql(*child)}"
                for name, *child in _parts(path, data_type, raw)
            )
            return (
                f"IF({field_ref} IS NULL, NULL, named_struct({', '.join(struct_args)}))"
            )
        if data_type == StringType():
            is_string = f"schema_of_variant(_again.kinds{path}) = 'STRING'"
            return f"IF(left({field_ref}, 1) NOT IN ('{{', '[') OR {is_string}, {field_ref}, NULL)"
        if data_type == _STRING_MAP_TYPE:
            strip_markers = "(key, value) -> regexp_replace(value, _again.number, '$1')"
            return f"transform_values(_again.exact{path}, {strip_markers})"
        return field_ref

    def collect_string_exprs(path: str, data_type: DataType) -> list[str]:
        if isinstance(data_type, StructType):
            return [
                expr
                for _, *child in _parts(path, data_type, raw)
                for expr in collect_string_exprs(*child)
            ]
        if data_type == _STRING_MAP_TYPE:
            return [f"map_values(`{struct_col}`{path})"]
        return [f"`{struct_col}`{path}"] if data_type == StringType() else []

    concatenated = F.expr(
        f"concat_ws(char(0), {', '.join([repr(''), *collect_string_exprs('', schema)])})"
    )
    # Use a lambda so each extra parse is evaluated once and excluded from code generation.
    fix_lambda = F.expr(f"_again -> {build_fix_sql('', schema)}")
    result = F.call_function("transform", F.array(reparsed), fix_lambda)[0]
    return F.when(concatenated.contains("\0{") | concatenated.contains("\0["), result)


def _parts(path: str, schema: StructType, raw: Sequence[str]) -> list[tuple]:
    """Return each field's name, path and type. Raw fields get type None so they stay unchanged."""
    return [
        (f.name, f"{path}.`{f.name}`", None if f.name in raw else f.dataType)
        for f in schema
    ]
