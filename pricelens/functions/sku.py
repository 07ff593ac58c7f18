"""Cutting the composite SKU into its parts.

A SKU is a hyphen-delimited string:
``ident-material-size-design-printing[-[finishing]]-quantity-turnaround``.
Tokens are numbered from 0 between literal hyphens; the stem is the SKU
without its last token (the delivery time).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stored for a SKU token that does not exist.
MISSING_TOKEN = "None"


def sku_stem(sku: Column) -> Column:
    """SKU without its last ``-`` and what follows; unchanged if no ``-``."""
    return F.regexp_replace(sku, r"-[^-]*\z", "")


def sku_suffix(sku: Column) -> Column:
    """Text after the last ``-`` (empty when the SKU has no ``-``)."""
    return F.regexp_extract(sku, r"-([^-]*)\z", 1)


def sku_token(sku: Column, index: int) -> Column:
    """Token ``index`` (0-based); a missing token is the text ``None``."""
    return F.coalesce(F.get(F.split(sku, "-"), index), F.lit(MISSING_TOKEN))


def sku_finishing(sku: Column) -> Column:
    """``[`` plus the text after the first ``[`` up to the next ``[`` or the end.

    NULL when the SKU has no ``[``.  The finishing does not stop at ``]``,
    so quantity and delivery tokens that follow it stay part of it.
    """
    return F.concat(F.lit("["), F.get(F.split(sku, r"\["), 1))


# The five parts that key recent sales, in output order.
PART_COLUMNS = ("sku_product_identifier", "sku_material", "sku_size",
                "sku_printing_option", "sku_finishing")


def sku_part_columns(sku: Column) -> list[Column]:
    """The five sales-attribution parts of a SKU, aliased by name."""
    return [
        sku_token(sku, 0).alias("sku_product_identifier"),
        sku_token(sku, 1).alias("sku_material"),
        sku_token(sku, 2).alias("sku_size"),
        sku_token(sku, 4).alias("sku_printing_option"),
        sku_finishing(sku).alias("sku_finishing"),
    ]


def match_key(col: Column) -> Column:
    """Sales parts compare with NULL read as the text ``None``."""
    return F.coalesce(col, F.lit(MISSING_TOKEN))
