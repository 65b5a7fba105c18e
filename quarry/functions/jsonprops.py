"""JSON property text: validity and top-level entries, with Spark's JSON built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict parsing: JSON proper, not the lenient dialect Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedFieldNames": "false", "mode": "PERMISSIVE"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A JSON number that is a value: outside string literals, and before a comma or a closing
# bracket.  Anything else that looks like a number stays as it is and breaks the parse.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NEXT_NUMBER = r"""\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(""" + _NUMBER + r")(?=\s*[,\]}])"
_MARK = "\ue000"


def _objects(text: Column) -> Column:
    """The text and an end mark parsed as an array of two objects; anything after a complete
    object breaks the array."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"#end":1}]')), "array<map<string,string>>", STRICT_JSON)


def _one_object(parsed: Column) -> Column:
    return (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & F.map_contains_key(F.get(parsed, 1), "#end")


def is_json_object(c: Column | str) -> Column:
    """True when the whole text parses as a JSON object, false otherwise (also for null text).

    Arrays, scalars, truncated text, text after the object and the lenient forms (single
    quotes, unquoted names, NaN) are no objects.
    """
    return F.coalesce(_one_object(_objects(_col(c))), F.lit(False))


def props_valid(c: Column | str) -> Column:
    """Event properties are valid when absent (null) or a JSON object."""
    col = _col(c)
    return col.isNull() | is_json_object(col)


def top_level_entries(c: Column | str) -> Column:
    """Map of top-level key to value text of a JSON object; null when not an object.

    Strings come without quotes, numbers and booleans as written, nested objects and arrays as
    compact JSON, and JSON null as null.  When a key repeats, its last value counts.  Spark
    would render ``1.50`` as ``1.5``, so numbers are turned into marked strings for the parse.
    """
    marked = F.regexp_replace(_col(c), _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"')
    last = lambda entries: F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    # transform over one array binds a value to a name, so that the text is parsed once
    bound = lambda value, use: F.get(F.transform(F.array(value), use), 0)
    entries = bound(_objects(marked), lambda parsed: F.when(_one_object(parsed), F.map_entries(F.get(parsed, 0))))
    return F.map_from_entries(F.transform(bound(entries, last), lambda e: F.struct(e["key"].alias("key"), F.regexp_replace(
        e["value"], f'"?{_MARK}({_NUMBER}){_MARK}"?', "$1").alias("value"))))
