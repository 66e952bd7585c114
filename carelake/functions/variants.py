"""Helpers for reading and updating JSON documents stored as VARIANT.

Any field in a healthcare feed can contain any type, so these accessors are strictly typed: they return SQL null
when a value or one of its parents is missing, JSON null or of another type. Only :func:`value` distinguishes a
missing key (SQL null) from a JSON null.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import with_pushdown_barrier
from carelake.functions.text import empty_to_null

# Raise the parser's default limits as far as the stack size in the session settings allows.
MAX_DEPTH = 3000
PARSER_LIMITS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_DEPTH + 1),
}
# Non-configurable limits: key length in characters and VARIANT size in bytes.
_MAX_KEY_CHARS = 50_000
_MAX_BYTES = 128 << 20

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **PARSER_LIMITS,
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INEXACT_NUMBER = r"-?+(?:[\d.]{39}|[\d.]{16,}+[eE]|[\d.]++[eE][-+]?\d{3})"
_WRAPPED_NUMBER = "urn:carelake:number"

# The column that stores each body's parsed document. It is wrapped in an array so that Parquet writes it as is.
STORED_DOCUMENT_COLUMN = "_kept_document"


def with_parsed_document(df: DataFrame, json_col: Column | str = "body") -> DataFrame:
    """Parse JSON into a ``doc`` column, which is null unless the input is exactly one valid JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is parsed as
    ``[text, hash of text]``: the hash is the second element only if there is no trailing content.
    A body whose document was stored by :func:`with_stored_document` is not parsed again.
    """
    if (
        STORED_DOCUMENT_COLUMN in df.columns
        and isinstance(json_col, str)
        and json_col == "body"
    ):
        return df.withColumn("doc", F.explode_outer(STORED_DOCUMENT_COLUMN)).drop(
            STORED_DOCUMENT_COLUMN
        )
    sentinel = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed_array = F.from_json(wrapped, "array<variant>", _STRICT_JSON)
    parsed_df = df.withColumn(
        "_sealed", F.when(F.rlike(json_col, F.lit(r"\A\s*\{")), parsed_array)
    )
    is_valid = F.get("_sealed", 1).try_cast("bigint") == sentinel
    return with_pushdown_barrier(
        parsed_df, "doc", F.when(is_valid, F.get("_sealed", 0))
    ).drop("_sealed")


def parse_variant(json_col: Column | str) -> Column:
    """Parse a JSON string that is known to be valid into a VARIANT."""
    return F.get(
        F.from_json(
            F.concat(F.lit("["), json_col, F.lit("]")), "array<variant>", PARSER_LIMITS
        ),
        0,
    )


def with_stored_document(parsed_df: DataFrame) -> DataFrame:
    """Copy ``doc`` to its storage column before a write, so jobs that read the rows repeatedly can skip parsing."""
    return parsed_df.withColumn(STORED_DOCUMENT_COLUMN, F.array("doc"))


def exceeds_parser_limits(json_col: Column | str) -> Column:
    """Check whether nesting depth, key length or size alone could have caused a parse failure."""
    brackets = F.split(F.regexp_replace(json_col, rf'{_STRING}|[^\[\]{{}}"]++', ""), "")

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    is_too_deep = F.aggregate(brackets, F.lit([0, 0]), track_depth)[1] > MAX_DEPTH
    has_long_key = F.rlike(json_col, F.lit(rf'"[^"]{{{_MAX_KEY_CHARS},}}+"\s*:'))
    size = F.octet_length(json_col)
    return (size > MAX_DEPTH) & ((size > _MAX_BYTES / 2) | has_long_key | is_too_deep)


def has_inexact_number(json_col: Column | str) -> Column:
    """Check for numbers that may lose precision in a VARIANT (38-digit decimal or double). Has no false negatives."""
    return F.rlike(json_col, F.lit(rf'[:,\[](?!")\s*+{_INEXACT_NUMBER}'))


def wrap_inexact_numbers(json_col: Column | str) -> Column:
    """Replace each JSON number that would lose precision in a VARIANT with an object holding it as a string."""
    pattern = (
        rf'\G((?:{_STRING}|[^"\d-]++|(?!{_INEXACT_NUMBER})[-+.\deE]++)*+)([-+.\deE]++)'
    )
    return F.regexp_replace(json_col, pattern, f'$1{{"{_WRAPPED_NUMBER}":"$2"}}')


def unwrap_numbers(json_col: Column | str) -> Column:
    """Reverse :func:`wrap_inexact_numbers` in a compact JSON string."""
    return F.regexp_replace(
        json_col, rf'\{{"{_WRAPPED_NUMBER}":"([-+.\deE]+)"\}}', "$1"
    )


def value(doc: Column | str, path: str) -> Column:
    """Return the value at the path as a VARIANT, regardless of its type."""
    return F.try_variant_get(doc, path, "variant")


def text(doc: Column | str, path: str = "$") -> Column:
    """Return the string at the path. Every value casts to STRING, but only a string casts to BINARY."""
    return F.try_variant_get(doc, path, "binary").cast("string")


def number(doc: Column | str, path: str = "$") -> Column:
    """Return the number at the path as a double. Casting via STRING prevents coercing booleans to 0 and 1."""
    as_string = F.try_variant_get(doc, path, "string")
    return F.when(
        F.isnull(F.try_variant_get(doc, path, "binary")), as_string.try_cast("double")
    )


def boolean(doc: Column | str, path: str = "$") -> Column:
    """Return the boolean at the path."""
    return F.when(
        F.schema_of_variant(value(doc, path)) == "BOOLEAN",
        F.try_variant_get(doc, path, "boolean"),
    )


def elements(doc: Column | str, path: str = "$") -> Column:
    """Return the array at the path as ``array<variant>``."""
    return F.try_variant_get(doc, path, "array<variant>")


def members(doc: Column | str, path: str = "$") -> Column:
    """Return the object at the path as ``map<string,variant>``."""
    return F.try_variant_get(doc, path, "map<string,variant>")


def keys(doc: Column | str, path: str = "$") -> Column:
    """Return the keys of the object at the path. Unlike :func:`members`, this does not copy the values."""
    return F.map_keys(F.try_variant_get(doc, path, "map<string,struct<>>"))


def view(doc: Column | str, path: str, schema: str) -> Column:
    """Cast the value at the path to the SQL type ``schema``, with null wherever the types do not match."""
    return F.try_variant_get(doc, path, re.sub(r"\bstring\b", "binary", schema)).cast(
        schema
    )


def record_id(doc: Column | str = "doc") -> Column:
    """Return the top-level ``id`` if it is a non-empty string."""
    return empty_to_null(text(doc, "$.id"))


def is_object(doc: Column | str, path: str = "$") -> Column:
    """Check whether the value at the path is an object."""
    return F.isnotnull(F.try_variant_get(doc, path, "struct<>"))


def is_empty(node: Column | str) -> Column:
    """Return true for JSON null, ``""``, ``[]`` and ``{}``."""
    return F.is_variant_null(node) | _size(node).eqNullSafe(0)


def is_truthy(node: Column | str) -> Column:
    """Return true unless the value is missing, empty, 0 or false."""
    return F.isnotnull(node) & F.coalesce(
        _size(node) > 0, F.try_variant_get(node, "$", "boolean"), F.lit(False)
    )


def _size(node: Column | str) -> Column:
    return F.coalesce(
        F.length(F.try_variant_get(node, "$", "binary")),
        F.array_size(F.try_variant_get(node, "$", "array<struct<>>")),
        F.array_size(keys(node)),
    )


def explode_children(df: DataFrame, node: str) -> DataFrame:
    """Explode the ``node`` column into one row per member or element, adding ``pos``, ``key`` and ``value``.

    Array elements have a null key. A node without children produces one row with all three columns null.
    """
    return df.lateralJoin(
        df.sparkSession.tvf.variant_explode_outer(F.col(node).outer())
    )


def build_struct(**fields: Column | str) -> Column:
    """Build a named struct from columns and string literals, for conversion to JSON or VARIANT."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def variant_literal(obj: object) -> Column:
    """Convert a Python value to a VARIANT literal."""
    return F.parse_json(F.lit(json.dumps(obj)))


def build_patch(new_values: Mapping[str, Column]) -> Column:
    """Build a map of members to set. Keys whose new VARIANT is SQL null are omitted, leaving them unchanged."""
    updates = F.create_map(
        *(part for key, new in new_values.items() for part in (F.lit(key), new))
    )
    return F.map_filter(updates, lambda _, new: F.isnotnull(new))


def apply_patch(node: Column | str, patch: Column | str) -> Column:
    """Add or overwrite an object's members with those in ``patch``. Non-object values are returned unchanged."""
    merged = F.map_zip_with(
        members(node), patch, lambda _, old, new: F.coalesce(new, old)
    )
    return F.coalesce(F.to_variant_object(merged), node)


def set_members(node: Column | str, **new_values: Column) -> Column:
    """Call :func:`apply_patch` with members given as keyword arguments."""
    return apply_patch(node, build_patch(new_values))


def map_elements(
    doc: Column | str, path: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each element of the array at the path. Return a VARIANT, or SQL null if there is no array."""
    return F.to_variant_object(F.transform(elements(doc, path), func))


def concat_json_objects(first: Column, second: Column) -> Column:
    """Concatenate two compact JSON objects into one without parsing them. The first must not be empty.

    The strings are sliced as binary to avoid the cost of counting characters.
    """
    prefix = F.substr(first.cast("binary"), F.lit(1), F.octet_length(first) - 1).cast(
        "string"
    )
    suffix = F.substr(second.cast("binary"), F.lit(2)).cast("string")
    return F.concat(prefix, F.when(second.startswith("{}"), "").otherwise(","), suffix)


def may_hold_falsy_member(json_col: Column | str) -> Column:
    """Return false only if no key in the JSON string has a null, empty, 0 or false value.

    This regex pre-filter is much cheaper than inspecting each value and rules out most real records. It makes no
    guarantee for keys starting with ``_``, which hold metadata rather than record content.
    """
    falsy_pattern = r"""[nf]|""|\[\s*\]|\{\s*\}|-?0(?!\.0*[1-9])"""
    return F.rlike(
        json_col,
        F.lit(rf""""(?=\s*+:\s*+(?:{falsy_pattern}))(?<![{{,]"_\w{{0,40}}")"""),
    )
