"""Parsers for numbers and municipality ids in loosely typed fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, substring, when

from panelspark.functions.numeric import finite

ID_WIDTH = 7
INVALID_ID = "0" * ID_WIDTH

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign, point and surrounding spaces. ``12,5``, ``-`` and ``NaN`` yield null."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an integer with optional sign and surrounding spaces. Any other input yields null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def id_from_number(code: Column) -> Column:
    """Truncate a numeric code to an integer and zero-pad it to at least seven digits. Non-finite codes yield null."""
    int_code = code.try_cast("bigint")
    padded = format_string(f"%0{ID_WIDTH}d", int_code)
    return when(int_code >= 10 ** (ID_WIDTH - 1), int_code.cast("string")).when(
        int_code.isNotNull(), padded
    )


def id_from_text(code: Column) -> Column:
    """Apply ``id_from_number`` to a decimal string such as ``3550308.0``. Unparseable codes yield null."""
    return id_from_number(
        when(code.rlike(_DECIMAL_PATTERN), code.try_cast("decimal(38, 19)"))
    )


def clean_id(code: Column) -> Column:
    """Apply ``id_from_text``, falling back to ``0000000`` for null or unparseable codes."""
    return coalesce(id_from_text(code), lit(INVALID_ID))


def extract_region(municipality_id: Column | str) -> Column:
    """Extract the macro-region, which is the first digit of a municipality's statistical id."""
    return substring(municipality_id, 1, 1)
