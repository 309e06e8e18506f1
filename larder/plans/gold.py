"""Wide gold fact tables: order lines enriched with customer and product attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.dedup import first_by
from larder.operators.joins import join_dimension
from larder.plans.customers import UNKNOWN
from larder.plans.orders import ORDER_COLUMNS, ORDER_KEY
from larder.session import materialize

# Attributes that gold takes from each dimension, with their defaults for missing values.
UNASSIGNED = "Unassigned"
CUSTOMER_DEFAULTS = {"customer_name": UNASSIGNED, "city": UNKNOWN, "market": UNKNOWN}
PRODUCT_DEFAULTS = {
    "product": UNASSIGNED,
    "category": UNASSIGNED,
    "division": UNASSIGNED,
}

GOLD_COLUMNS = (*ORDER_COLUMNS, *CUSTOMER_DEFAULTS, *PRODUCT_DEFAULTS)

# An order is represented by its first line when sorted ascending by these columns.
LINE_RANKING = ("product_id", "customer_id", "order_qty")


def with_customer_attributes(
    df: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Add customer attributes, using defaults for unmatched customers and null values."""
    defaults = {name: CUSTOMER_DEFAULTS[name] for name in attributes}
    return join_dimension(
        df, customers.select("customer_id", *attributes), ["customer_id"], defaults
    )


def with_product_attributes(
    df: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Add product attributes, using defaults for unmatched products and null values."""
    defaults = {name: PRODUCT_DEFAULTS[name] for name in attributes}
    return join_dimension(
        df, products.select("product_id", *attributes), ["product_id"], defaults
    )


def wide_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the wide fact table with one row per order line."""
    enriched_df = _with_dimension_attributes(
        orders.select(*ORDER_COLUMNS), customers, products
    )
    return enriched_df.select(*GOLD_COLUMNS)


def wide_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the wide fact table with one row per order and date.

    Only the line with the smallest product id is kept, so quantities must be summed from
    :func:`wide_lines`.
    """
    first_lines = first_by(orders.select(*ORDER_COLUMNS), ORDER_KEY, LINE_RANKING)
    return wide_lines(first_lines, customers, products)


def recompute_stale_lines(
    gold: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the gold rows with stale dimension attributes, updated to the current values.

    Stale ids are found first, so only lines with a stale or null id are joined to the dimensions.
    """

    def has_changed(attributes: dict[str, str]) -> Column:
        stored_values = F.struct(
            *[F.col("_stored")[name].alias(name) for name in attributes]
        )
        return ~F.struct(*attributes).eqNullSafe(stored_values)

    stored_attributes = F.struct(*CUSTOMER_DEFAULTS, *PRODUCT_DEFAULTS).alias("_stored")
    order_lines = gold.select(*ORDER_COLUMNS, stored_attributes)
    for key, dimension, defaults in (
        ("customer_id", customers, CUSTOMER_DEFAULTS),
        ("product_id", products, PRODUCT_DEFAULTS),
    ):
        stale_ids = materialize(_find_stale_ids(gold, dimension, key, defaults))
        order_lines = join_dimension(
            order_lines, stale_ids.withColumn(f"_old_{key}", F.lit(True)), [key]
        )
    candidate_filter = "_old_customer_id OR _old_product_id OR customer_id IS NULL OR product_id IS NULL"
    return (
        _with_dimension_attributes(
            order_lines.filter(candidate_filter), customers, products
        )
        .select(
            *GOLD_COLUMNS,
            has_changed(CUSTOMER_DEFAULTS).alias("customer_changed"),
            has_changed(PRODUCT_DEFAULTS).alias("product_changed"),
        )
        .filter("customer_changed OR product_changed")
    )


def _find_stale_ids(
    gold: DataFrame, dimension: DataFrame, key: str, defaults: dict[str, str]
) -> DataFrame:
    stored_df = (
        gold.select(key, *defaults)
        .distinct()
        .select(key, F.struct(*defaults).alias("_old"))
    )
    joined_df = join_dimension(
        stored_df, dimension.select(key, *defaults), [key], defaults
    )
    return (
        joined_df.filter(~F.struct(*defaults).eqNullSafe(F.col("_old")))
        .select(key)
        .distinct()
    )


def _with_dimension_attributes(
    order_lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    order_lines = with_customer_attributes(order_lines, customers, *CUSTOMER_DEFAULTS)
    return with_product_attributes(order_lines, products, *PRODUCT_DEFAULTS)
