"""Nutrition arithmetic and the nutrient JSON object.

All expressions are built-in Spark functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import as_column
from larder.functions.values import finite

# The four nutrient keys read from the JSON object, with their types.
NUTRIENT_SCHEMA = T.StructType(
    [
        T.StructField("sodium", T.DoubleType(), True),
        T.StructField("sugars", T.DoubleType(), True),
        T.StructField("fat", T.DoubleType(), True),
        T.StructField("proteins", T.DoubleType(), True),
    ]
)

NUTRIENT_FIELDS = [f.name for f in NUTRIENT_SCHEMA.fields]

# Strict JSON: no single quotes, no NaN or Infinity, no leading zeros,
# no unquoted field names, no comments.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# A JSON object text: '{' ... '}' with only JSON whitespace outside.
_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def calories(sugars: Column | str, proteins: Column | str, fat: Column | str) -> Column:
    """Energy per 100 g: 4 x (sugars + proteins) + 9 x fat.

    Sugars stand in for total carbohydrate on purpose. Null when any input is
    null; negative or huge inputs are used as they are.
    """
    s, p, f = as_column(sugars), as_column(proteins), as_column(fat)
    return F.lit(4.0) * (s + p) + F.lit(9.0) * f


def rescale(col: Column | str, divisor: float = 1000.0) -> Column:
    """Divide a measure by ``divisor`` (milligrams to grams by default)."""
    return as_column(col) / F.lit(float(divisor))


# The object is read as the first of two array elements: text behind it would stop the second from being read.
_GUARDED_SCHEMA = T.ArrayType(T.StructType([*NUTRIENT_SCHEMA.fields, T.StructField("end", T.IntegerType())]))


def nutrient_elements(col: Column | str) -> Column:
    """Nutrient JSON text as parsed array elements, for :func:`checked_nutrients`."""
    c = as_column(col)
    guarded = F.when(c.rlike(_OBJECT_SHAPE), F.concat(F.lit("["), c, F.lit(',{"end":1}]')))
    return F.from_json(guarded, _GUARDED_SCHEMA, STRICT_JSON_OPTIONS)


def checked_nutrients(elements: Column | str) -> Column:
    """``struct<sodium, sugars, fat, proteins>`` of a text that holds one object and nothing else; else null fields."""
    e = as_column(elements)
    whole = (F.size(e) == 2) & (F.get(e, F.lit(1))["end"] == 1)
    first = F.get(e, F.lit(0))
    return F.struct(*[F.when(whole, finite(first[n])).alias(n) for n in NUTRIENT_FIELDS])


def parse_nutrients(col: Column | str) -> Column:
    """Parse nutrient JSON text into ``struct<sodium, sugars, fat, proteins>``.

    Only the exact lower-case keys of a strict JSON object count. Invalid or
    truncated text, text behind the object, single quotes, non-objects,
    other-case keys, JSON null, quoted numbers and numbers too large for a
    double all give null fields; other keys are ignored. The struct itself is
    never null, so its fields can be selected directly.
    """
    return checked_nutrients(nutrient_elements(col))
