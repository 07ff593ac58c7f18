"""Spelling resolution through small literal maps.

First match wins: callers pass a map already reduced to one target per
spelling.  Unlisted spellings stand for themselves and NULL stays NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_map(mapping: Mapping) -> Column:
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def lookup(col: Column, mapping: Mapping) -> Column:
    """Mapped value of ``col``, NULL when unlisted."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(literal_map(mapping), col)


def resolve(col: Column, mapping: Mapping) -> Column:
    """Mapped value of ``col``, or ``col`` itself when unlisted."""
    if not mapping:
        return col
    return F.coalesce(lookup(col, mapping), col)
