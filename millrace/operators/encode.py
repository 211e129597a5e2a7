"""Conform result rows to a sink schema and encode them as JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from millrace.operators import exact_numbers
from millrace.operators.conversions import is_finite
from millrace.sqltext import evaluate_once, identifier, sql_literal

# Date and timestamp formats used in JSON records.
JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

_NESTED = (ArrayType, MapType, StructType)


def find_missing_fields(df: DataFrame, schema: StructType) -> list[str]:
    """Return the sink fields that have no matching column in ``df`` (case-sensitive)."""
    return [name for name in schema.names if name not in df.columns]


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    nulls_as_zero: bool = False,
    first_col_alias: str | None = None,
) -> DataFrame:
    """Select and cast the sink fields of ``df`` in schema order, dropping other columns.

    Values that can't be cast to their declared type become null, as do NaN and infinities,
    which JSON can't represent. With ``nulls_as_zero``, numbers and booleans that are null in
    ``df`` become 0 or false. With ``first_col_alias``, the first column is kept under that name.
    """
    if missing := find_missing_fields(df, schema):
        raise ValueError(f"the result has no column for the sink fields {missing}")
    # Select columns by position, because names may be duplicated or differ only in case.
    aliases = [f"_{index}" for index in range(len(df.columns))]
    source_cols = {
        field.name: (alias, field.dataType) for alias, field in zip(aliases, df.schema)
    }
    return df.toDF(*aliases).selectExpr(
        *(
            [f"{aliases[0]} AS {identifier(first_col_alias)}"]
            if first_col_alias
            else []
        ),
        *(
            f"{_convert(*source_cols[field.name], field.dataType, nulls_as_zero)}"
            f" AS {identifier(field.name)}"
            for field in schema
        ),
    )


def has_objects(data_type: DataType) -> bool:
    """Return whether the type contains an ``object`` (VARIANT) at any nesting level."""
    return "variant" in data_type.simpleString()


def json_text(value: str, data_type: DataType) -> Column:
    """Serialize a struct, map, array or variant SQL expression to compact JSON, omitting null fields."""
    options = {**JSON_OPTIONS, "ignoreNullFields": "true"}
    json_expr = f"to_json({value}, {_to_sql_map(options)})"
    return F.expr(
        exact_numbers.unwrap_numbers(json_expr) if has_objects(data_type) else json_expr
    )


def json_record(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as one JSON object."""
    return json_text(f"struct({', '.join(map(identifier, schema.names))})", schema)


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON record in a single string column, ``value``."""
    return df.select(json_text("struct(*)", df.schema).alias("value"))


def parse_encoded(encoded_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of :func:`encode` back into rows, preserving numbers in ``object`` fields."""

    def parse_fields(text: str, with_objects: bool) -> str:
        subschema = StructType(
            [field for field in schema if has_objects(field.dataType) == with_objects]
        )
        options = _to_sql_map({**JSON_OPTIONS, "mode": "FAILFAST"})
        return evaluate_once(
            f"from_json({text}, {sql_literal(subschema.json())}, {options})"
        )

    parsed_df = encoded_df.selectExpr(
        f"{parse_fields('value', with_objects=False)} AS plain",
        f"{parse_fields(exact_numbers.wrap_numbers('value'), with_objects=True)} AS objects",
    )
    parsed_structs = {False: parsed_df["plain"], True: parsed_df["objects"]}
    columns = [
        parsed_structs[has_objects(field.dataType)][field.name] for field in schema
    ]
    return parsed_df.select(columns).toDF(*schema.names)


def _to_sql_map(options: dict[str, str]) -> str:
    return f"map({', '.join(sql_literal(text) for pair in options.items() for text in pair)})"


def _convert(
    value: str, source_type: DataType, target_type: DataType, nulls_as_zero: bool
) -> str:
    sql_type = target_type.simpleString()
    match target_type:
        case NullType():
            return "NULL"
        case VariantType() if isinstance(source_type, _NESTED):
            return f"to_variant_object({value})"
        case StringType() if isinstance(source_type, _NESTED):
            return f"to_json({value})"
    converted = f"try_cast({value} AS {sql_type})"
    if isinstance(target_type, FloatType | DoubleType):
        converted = f"IF({is_finite(converted)}, {converted}, NULL)"
    if nulls_as_zero and isinstance(target_type, NumericType | BooleanType):
        converted = f"IF({value} IS NULL, CAST(0 AS {sql_type}), {converted})"
    return converted
