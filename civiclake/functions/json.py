"""JSON expressions for API records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Reader options under which only standard JSON is valid: no single quotes, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Put before a number that stands in quotes for the time of parsing; a private character of Unicode.
NUMBER_MARK = "\ue000"
_OUTSIDE_STRINGS = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def quote_numbers(json_text: Column) -> Column:
    """Put every number into quotes, so that parsing keeps its digits: 1.50 would become 1.5.

    Numbers that are not valid JSON stay, so the text stays invalid.
    """
    return F.regexp_replace(json_text, rf"(?s)\G({_OUTSIDE_STRINGS})({_NUMBER})(?=\s*[,\]}}])", rf'$1"{NUMBER_MARK}$2"')


def restore_numbers(text: Column) -> Column:
    """Undo ``quote_numbers`` in a parsed value, whether it is a number or holds some."""
    plain = F.regexp_replace(text, rf'"{NUMBER_MARK}([^"]*)"|^{NUMBER_MARK}', "$1")
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), plain).otherwise(text)


def named_object_text(json_text: Column, field: str = "nome") -> Column:
    """Replace a JSON object by its ``field`` text, else by its compact JSON.

    ``json_text`` is a record value as parsed into text: objects appear as
    their compact JSON, other values as their decoded text.  An object whose
    ``field`` is missing, null or empty keeps its JSON text; values that are
    not objects pass through; null stays null.
    """
    name = F.get_json_object(json_text, f"$.{field}")
    return F.when(json_text.startswith("{"), F.coalesce(F.nullif(name, F.lit("")), json_text)) \
        .otherwise(json_text)
