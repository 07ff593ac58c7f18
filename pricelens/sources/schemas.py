"""Explicit schemas of the input tables.

Reading with a declared schema keeps the scan independent of whatever a
file footer claims and lets Spark prune columns before reading them.
"""

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


OBSERVATIONS = _fields(
    ("observation_id", LongType()),
    ("time_price_updated", TimestampType()),
    ("country_name", StringType()),
    ("product_name", StringType()),
    ("sku", StringType()),
    ("quantity", LongType()),
    ("turnaround", LongType()),
    ("material", StringType()),
    ("size", StringType()),
    ("cover", StringType()),
    ("finishing", StringType()),
    ("competitor_name", StringType()),
    ("salesprice_comp_r1", DoubleType()),
    ("salesprice_comp_all", DoubleType()),
    ("competitor_price_comp_r1", DoubleType()),
    ("cost_price", DoubleType()),
    ("supplier_price", DoubleType()),
    ("carrier_cost", DoubleType()),
    ("supplier", StringType()),
    ("loaded_at", TimestampType()),
)

SALES = _fields(
    ("country", StringType()),
    ("sku_product_identifier", StringType()),
    ("sku_material", StringType()),
    ("sku_size", StringType()),
    ("sku_printing_option", StringType()),
    ("sku_finishing", StringType()),
    ("total_revenue", DecimalType(18, 2)),
    ("order_items", LongType()),
)

MARKET_SELLERS = _fields(
    ("market", StringType()),
    ("kind", StringType()),
    ("name", StringType()),
    ("position", IntegerType()),
)

SELLER_ALIASES = _fields(
    ("alias_rank", IntegerType()),
    ("alias", StringType()),
    ("seller", StringType()),
)

COUNTRY_ALIASES = _fields(
    ("spelling", StringType()),
    ("market", StringType()),
)

TRACKED_PRODUCTS = _fields(("product_name", StringType()))

# Columns of the observation feed that the not-NULL source check covers.
OBSERVATION_CHECKED_COLUMNS = ("time_price_updated", "country_name",
                               "product_name", "sku", "quantity", "turnaround",
                               "material", "size")
# Every column of the sales export is checked.
SALES_CHECKED_COLUMNS = tuple(f.name for f in SALES.fields)
