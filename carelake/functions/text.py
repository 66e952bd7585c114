"""Column expressions for strings and arrays."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_bom(text: Column | str) -> Column:
    """Remove leading byte order marks."""
    return F.ltrim(text, F.lit(BYTE_ORDER_MARK))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, for keywords. Unlike ``lower``, this avoids loading the ICU tables in the JVM."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return F.coalesce(strip(text), F.lit("")) == ""


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def words(text: Column | str) -> Column:
    """Split a string on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def coalesce_array(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def map_lookup(
    mapping: Mapping[str, str | int | Sequence[str]],
    key: Column | str,
    dtype: str = "string",
) -> Column:
    """Look up a key in a constant mapping with values of SQL type ``dtype``, returning null if it is missing.

    The mapping is passed to Spark as a single JSON literal, which the optimizer constant-folds into a map.
    """
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string,{dtype}>"), key
    )
