"""Column expressions for cleaning strings and building names."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens treated as missing values. They are case-sensitive and are matched before trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All 29 whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def nullify_tokens(name: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens in the named column with null."""
    return _null_if_missing(f"`{name}`", tokens, f"`{name}`")


def clean(name: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null and trim whitespace from all other values.

    Tokens are matched first, so a padded token is kept as text and a whitespace-only value becomes ''.
    """
    col_sql = f"`{name}`"
    # Trimming by a character set decodes the whole string. Nearly all values start and end with
    # visible ASCII, and checking those two bytes is about three times faster.
    last_byte = f"substring(binary({col_sql}), -1)"
    is_trimmed = f"{col_sql} >= '!' AND {col_sql} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return _null_if_missing(
        col_sql,
        tokens,
        f"IF({is_trimmed}, {col_sql}, btrim({col_sql}, {_sql_string_literal(WHITESPACE)}))",
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate cleaned first and last names with a space, returning '' if both are missing."""
    return F.trim(F.concat_ws(" ", first_name, last_name))


def assignee_name(
    organisation_col: str, first_name_col: str, last_name_col: str
) -> Column:
    """Return the cleaned organisation name, falling back to the individual's name, or '' if both are missing."""
    organisation = F.col(organisation_col)
    return F.when(organisation != "", organisation).otherwise(
        full_name(first_name_col, last_name_col)
    )


def fill_missing(column: Column | str, text: str) -> Column:
    """Replace nulls with ``text``."""
    return F.coalesce(column, F.lit(text))


def ascii_lower(text: Column | str, drop: str = "") -> Column:
    """Lowercase A-Z only, regardless of locale, and remove the characters in ``drop``."""
    return F.translate(text, string.ascii_uppercase + drop, string.ascii_lowercase)


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct runs of letters, marks and digits, lowercasing A-Z."""
    return F.array_distinct(
        F.regexp_extract_all(ascii_lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def digest(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, a grouping key that avoids shuffling long texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _null_if_missing(col_sql: str, tokens: Sequence[str], value_sql: str) -> Column:
    # Building the expression as SQL takes one JVM call instead of one per token and column.
    return F.expr(
        f"IF({col_sql} IN ({', '.join(map(_sql_string_literal, tokens))}), NULL, {value_sql})"
        if tokens
        else value_sql
    )


def _sql_string_literal(text: str) -> str:
    """Build a SQL literal, Unicode-escaping characters that the parser or variable substitution could misread."""
    return (
        "'" + re.sub(r"[\\'$\s]", lambda match: f"\\u{ord(match[0]):04X}", text) + "'"
    )
