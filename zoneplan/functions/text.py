"""Normalise manually entered text, and format and parse utilisation equations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    nullif,
    regexp_extract,
    trim,
    upper,
    when,
)

# Output formats for a published equation and its two coefficients.
EQUATION_FORMAT = "UR_ZONE_CORRECTED = %s + %s * AOD_AVG"
COEFFICIENT_FORMAT = "0.0000"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE]-?[0-9]++)?"
_EQUATION_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}([^=]*?){_WHITESPACE_PATTERN}="
    rf"{_WHITESPACE_PATTERN}({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}\+"
    rf"{_WHITESPACE_PATTERN}({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}\*"
    rf"{_WHITESPACE_PATTERN}([^=+*]*?){_WHITESPACE_PATTERN}\z"
)


def city_to_market(city_name: str | Column) -> Column:
    """Normalise a city name to its market key by trimming and uppercasing it."""
    return upper(trim(city_name))


def first_word(text: str | Column) -> Column:
    """Return the first token delimited by Unicode whitespace, or null for blank text."""
    return nullif(regexp_extract(text, r"\P{IsWhite_Space}+", 0), lit(""))


def format_equation(intercept: Column, slope: Column) -> Column:
    """Format a fitted line for publication. A negative slope is rendered as '+ -0.0123'."""
    coefficients = [
        call_function("format_number", coefficient, lit(COEFFICIENT_FORMAT))
        for coefficient in (intercept, slope)
    ]
    return format_string(EQUATION_FORMAT, *coefficients)


def is_equation(text: Column) -> Column:
    """Return whether ``text`` matches 'lhs = constant + coefficient * variable'; false for null."""
    return coalesce(text.rlike(_EQUATION_PATTERN), lit(False))


def parse_equation(text: Column) -> list[Column]:
    """Parse ``text`` into lhs, constant, coefficient and variable_name; all null if malformed."""
    valid_text = when(is_equation(text), text)
    return [
        regexp_extract(valid_text, _EQUATION_PATTERN, 1).alias("lhs"),
        regexp_extract(valid_text, _EQUATION_PATTERN, 2)
        .cast("double")
        .alias("constant"),
        regexp_extract(valid_text, _EQUATION_PATTERN, 3)
        .cast("double")
        .alias("coefficient"),
        regexp_extract(valid_text, _EQUATION_PATTERN, 4).alias("variable_name"),
    ]
