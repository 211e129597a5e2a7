"""Build SQL expressions that validate JSON values and cast them to the supported schema types."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    TimestampNTZType,
    VariantType,
)

from millrace.operators import exact_numbers, marked_json
from millrace.operators.marked_json import NUMBER
from millrace.sqltext import let, sql_literal

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r" \d\d:\d\d:\d\d"
# Numbers that are zero at any decimal scale. Rescaling 1e-999999999 would stall a task.
_ZERO_OR_UNDERFLOW = r"\A(?:-?0(?:\.0+)?[eE].*|.*[eE]-0*[1-9]\d{3,})\z"


def cast_exact(value: str, data_type: DataType) -> str:
    """Cast a marked JSON value to ``data_type``, returning null if it is null or incompatible."""
    sql_type = data_type.simpleString()
    number = marked_json.scalar_matching(value, NUMBER)
    decimal = f"regexp_replace({number}, {sql_literal(_ZERO_OR_UNDERFLOW)}, '0')"
    match data_type:
        case NullType():
            return "NULL"
        case StringType():
            return marked_json.to_text(value)
        case IntegerType() | LongType():
            return f"try_cast({let('number', number, _integer_part('number'))} AS {sql_type})"
        case FloatType() | DoubleType():
            return let(
                "x", f"CAST({number} AS {sql_type})", f"IF({is_finite('x')}, x, NULL)"
            )
        case DecimalType():
            return f"try_cast({decimal} AS {sql_type})"
        case BooleanType():
            return f"boolean({marked_json.scalar_matching(value, 'true|false')})"
        case DateType():
            return f"try_cast({marked_json.scalar_matching(value, _DATE)} AS DATE)"
        case TimestampNTZType():
            return f"try_cast({marked_json.scalar_matching(value, _TIMESTAMP)} AS TIMESTAMP_NTZ)"
        case VariantType():
            is_string = f"startswith({value}, '{marked_json.MARK}')"
            parsed = f"try_parse_json({exact_numbers.wrap_numbers('text')})"
            variant = f"IF({is_string}, CAST(text AS VARIANT), {parsed})"
            return let("text", marked_json.to_text(value), variant)
        case ArrayType(elementType=element_type):
            return let(
                "items",
                marked_json.parse_elements(value),
                _cast_array_exact("items", element_type),
            )
        case MapType(valueType=value_type):
            typed_map = f"map_from_arrays(pairs.key, {_cast_array_exact('pairs.value', value_type)})"
            return let("pairs", marked_json.parse_entries(value), typed_map)
    raise TypeError(f"records can't hold {sql_type}")


def accepts_anything(data_type: DataType) -> bool:
    """Return whether every JSON value is valid for ``data_type``."""
    return isinstance(data_type, StringType | VariantType | NullType)


def is_finite(number: str) -> str:
    """Build a predicate that rejects infinities and NaN, which Spark orders above infinity."""
    return f"abs({number}) < double('Infinity')"


def _integer_part(number: str) -> str:
    """Truncate a JSON number to an integer, shifting the decimal point as text to avoid rounding."""
    digits = f"trim(LEADING '0' FROM regexp_replace({number}, '[eE].*|[-.]', ''))"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.*)') AS DOUBLE), 0)"
    integer_length = (
        rf"length(digits) - length(regexp_extract({number}, r'\.(\d+)')) + {exponent}"
    )
    # Cap the length at 20 digits, which already overflows every integer type.
    integer_digits = f"rpad(digits, int(least(greatest({integer_length}, 0), 20)), '0')"
    return let(
        "digits",
        digits,
        f"concat(IF(startswith({number}, '-'), '-0', '0'), {integer_digits})",
    )


def _cast_array_exact(items: str, element_type: DataType) -> str:
    """Cast an array of marked values, returning null if any non-null element is incompatible."""
    typed_array = f"transform({items}, item -> {cast_exact('item', element_type)})"
    if accepts_anything(element_type):
        return typed_array
    cast_failures = (
        f"zip_with({items}, typed, (sent, kept) -> sent IS NOT NULL AND kept IS NULL)"
    )
    return let(
        "typed", typed_array, f"IF(array_contains({cast_failures}, true), NULL, typed)"
    )
