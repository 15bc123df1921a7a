"""Column expressions for trimming and splitting the catalogue's free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter for the genres, actors, directors and tags fields.
LIST_SEPARATOR = "|"


def trim_controls(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020. Other Unicode whitespace is preserved."""
    return F.regexp_extract(text, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into non-empty lowercase tokens. Punctuation stays attached to its token."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[^ \t\n\x0B\f\r]+"), 0)


def split_list(text: Column | str) -> Column:
    """Split a delimited string into lowercase items, trimming spaces. Empty items are preserved."""
    return F.transform(
        F.split(F.lower(text), re.escape(LIST_SEPARATOR)), lambda item: F.trim(item)
    )


def join_list(items: Column | str) -> Column:
    """Join an array into a delimited string. Return null for a null array."""
    return F.array_join(items, LIST_SEPARATOR)
