"""String helpers for whitespace, letter case and malformed encodings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    encode,
    is_valid_utf8,
    lit,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The well-formed UTF-8 sequences of two to four bytes (RFC 3629), one pattern character per byte.
_MULTIBYTE_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def is_null_or_empty(text: Column | str) -> Column:
    """Check whether the value is null or the empty string."""
    return coalesce(text, lit("")) == ""


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_unsigned_int(text: Column | str, data_type: str) -> Column:
    """Cast a digits-only string to `data_type`. Return null for any other input and on overflow."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def concat_sorted(values: Column | str, separator: str) -> Column:
    """Aggregate the non-null values into a delimited string in code point order, or null if there are none."""
    sorted_values = sort_array(collect_list(values))
    return when(count(values) > 0, array_join(sorted_values, separator))


def decode_utf8_lenient(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not part of a well-formed sequence.

    Malformed values are matched byte by byte via Latin-1, because replacing invalid bytes with U+FFFD first
    would make them indistinguishable from a literal U+FFFD in the input.
    """
    raw = as_column(raw)
    text = raw.cast("string")
    sanitized = regexp_replace(
        decode(raw, "ISO-8859-1"), rf"({_MULTIBYTE_SEQUENCE})|[\x80-\xFF]", "$1"
    )
    return when(is_valid_utf8(text), text).otherwise(
        encode(sanitized, "ISO-8859-1").cast("string")
    )


def extract_groups(line: Column, pattern: str, num_groups: int) -> Column:
    """Match `pattern` once at the start of a line and return its capture groups as an array.

    `regexp_extract` would rerun the match for each group. Every element is empty if the line does not match.
    """
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, num_groups + 1)
    )
    return split(
        regexp_replace(line, rf"(?Us)\A(?:{pattern})?.*", replacement), "\n", num_groups
    )
