"""Expressions over comma-separated tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","

# Leading or trailing white space, Unicode-aware.
_PADDED = r"(?U)^\s|\s\z"

# A well-formed id: one or more ASCII digits.
DIGITS = r"^[0-9]+\z"


def is_tagged(tags: Column) -> Column:
    """A list that holds at least one token: not null and not ''."""
    return tags.isNotNull() & (tags != F.lit(""))


def tokens(tags: Column) -> Column:
    """Split at every comma; empty tokens (also a trailing one) and spaces are kept."""
    return F.split(tags, SEPARATOR, -1)


def is_label_token(tag: Column) -> Column:
    """A token that may become a label: not empty, no surrounding white space."""
    return (tag != F.lit("")) & ~tag.rlike(_PADDED)


def is_padded(value: Column) -> Column:
    """Leading or trailing white space."""
    return value.rlike(_PADDED)


def has_bad_token(tags: Column) -> Column:
    """Some token is not a plain run of ASCII digits (covers empty tokens)."""
    return F.exists(tokens(tags), lambda t: ~t.rlike(DIGITS))


def asset_url(item_id: Column, prefix: str, suffix: str = ".jpg") -> Column:
    """Prefix + id + suffix, unescaped."""
    return F.concat(F.lit(prefix), item_id, F.lit(suffix))
