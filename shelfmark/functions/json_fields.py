"""Typed reads of fields from JSON message payloads.

Topic payloads are UTF-8 JSON written by several producers: ids arrive as
JSON integers or as digit strings, keys come in any order, extra fields may
be huge, and some payloads are not JSON objects at all.  Payloads are read
with ``from_json`` and a fixed schema whose fields are ``VARIANT``: the
parser skips fields it does not need, and each wanted field keeps its JSON
type.  The parser itself stops after one value and ignores what follows, so
the payload is read as the only element of an array: text after the object,
a second object or anything else that is not one JSON object gives null.  So a JSON integer and a digit string can both be accepted while
``5.0``, ``1e3``, ``true``, ``null`` and out-of-range numbers are refused.
Everything stays a built-in expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits only; ``$`` would also match before a final newline.
DIGITS = r"\A[0-9]+\z"


def payload_text(col: Column) -> Column:
    """A binary payload as text, null when it is not valid UTF-8."""
    return F.try_validate_utf8(col.cast("string"))


def parse_fields(text: Column, names: list[str]) -> Column:
    """The payload parsed with a fixed schema: one VARIANT field per name.

    The struct is null unless the payload is exactly one JSON object.
    """
    fields = ", ".join(f"`{n}`: VARIANT" for n in names)
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Wrapped in an array so that the payload is parsed once, not per use.
    single = F.filter(F.array(items), lambda found: F.size(found) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def is_json_object(parsed: Column) -> Column:
    """True when the payload parsed as a JSON object."""
    return parsed.isNotNull()


def json_type(parsed: Column, name: str) -> Column:
    """The JSON type of field ``name`` as Spark names it (BIGINT, STRING, VOID ...)."""
    return F.schema_of_variant(parsed[name])


def json_id(parsed: Column, name: str) -> Column:
    """Field ``name`` as a bigint id, or null when the field is not usable.

    Usable: a JSON integer within bigint range, or a JSON string of ASCII
    digits only whose value fits a bigint.  Fractions, exponents, booleans,
    nulls, signs inside strings and absent fields give null.
    """
    value = parsed[name]
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        .when((kind == "STRING") & as_text.rlike(DIGITS), as_text.try_cast("bigint"))
    )


def json_string(parsed: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string, else null (numbers included)."""
    return F.when(json_type(parsed, name) == "STRING",
                  F.try_variant_get(parsed[name], "$", "string"))
