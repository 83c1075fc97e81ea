"""Column expressions built from Spark's built-in functions."""

from larder.functions.columns import as_column, column, quoted
from larder.functions.nutrition import NUTRIENT_SCHEMA, calories, parse_nutrients, rescale
from larder.functions.records import creation_year, row_json
from larder.functions.text import is_non_blank, is_present, lacks_text, sanitize_label, tidy_name
from larder.functions.values import parse_decimal, parse_integer, parse_iso_timestamp, typed_value

__all__ = [
    "NUTRIENT_SCHEMA", "as_column", "calories", "column", "creation_year", "is_non_blank", "is_present",
    "lacks_text", "parse_decimal", "parse_integer", "parse_iso_timestamp", "parse_nutrients", "quoted",
    "rescale", "row_json", "sanitize_label", "tidy_name", "typed_value",
]
