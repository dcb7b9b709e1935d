"""Strict reading of JSON objects whose fields are open-ended.

Text counts only when all of it is one JSON object.  Numbers keep their text,
so ``1.50`` and ``1e2`` come out as written: before parsing, each number is
turned into a string with a mark in front, which the functions here take off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomscope.functions.cleaning import strip_ws

NUMBER_MARK = ""
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Everything up to the next number outside strings, and that number.
_NUMBER = rf'\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
_STRICT = {"allowUnquotedControlChars": "false", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """The text's fields as a map from name to variant, or null when the whole
    text isn't one JSON object.  The last of equal names counts."""
    t = strip_ws(text)
    one_value = F.from_json(F.concat(F.lit('{"v":'), t, F.lit(',"z":1}')), "v string, z int", _STRICT)["z"] == 1
    one_object = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<map<string,string>>", _STRICT)) == 1
    marked = F.regexp_replace(t, _NUMBER, f'$1"{NUMBER_MARK}$2"')
    fields = F.from_json(marked, "map<string,variant>", _STRICT)

    def last_of_each(m: Column) -> Column:
        return F.map_from_entries(F.filter(F.map_entries(m), lambda e, i: i == F.size(m) - F.array_position(
            F.reverse(F.map_keys(m)), e["key"])))

    return F.when(t.startswith("{") & one_value & one_object, F.transform(F.array(fields), last_of_each)[0])


def value_text(value: Column) -> Column:
    """A field's value as text: strings as they are, others as JSON; null for
    a JSON null."""
    text = F.regexp_replace(value.cast("string"), f'"{NUMBER_MARK}([^"]*)"', "$1")
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.regexp_replace(text, f"^{NUMBER_MARK}", ""))


def json_text(value: Column) -> Column:
    """A field's value as JSON text, strings in quotes; null for a JSON null."""
    text = F.regexp_replace(F.to_json(value), f'"{NUMBER_MARK}([^"]*)"', "$1")
    return F.when(value.isNotNull() & ~F.is_variant_null(value), text)
