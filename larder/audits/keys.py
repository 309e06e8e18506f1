"""Audits of key uniqueness, referential integrity and skew."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layers import open_layers
from larder.operators.columns import union_all
from larder.operators.dedup import repeated_keys
from larder.operators.joins import join_dimension
from larder.operators.profile import find_heavy_hitters, profile_key
from larder.operators.ranking import top_k
from larder.plans.orders import ORDER_DATE
from larder.plans.products import PLACEHOLDER_IDS


def find_top_duplicate_keys(
    df: DataFrame, keys: list[str], limit: int = 10
) -> DataFrame:
    """Return the most frequent duplicate keys, ranked by row count."""
    ranked = top_k(repeated_keys(df, keys), limit, [F.desc("row_count"), *keys])
    return ranked.select("position", *keys, "row_count")


def profile_keys(tables: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Return one key profile per ``(table name, DataFrame, key column)`` tuple."""
    return union_all(
        profile_key(df, key).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*"
        )
        for name, df, key in tables
    )


def find_orphans(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find customer and product ids on order lines with no matching dimension row, with totals."""
    dimensions = {"customer_id": customers, "product_id": products}
    for key, dimension in dimensions.items():
        lines = join_dimension(
            lines, dimension.select(key, F.lit(True).alias("_known")), [key]
        )
        lines = lines.withColumn(key, F.when(F.isnull("_known"), F.col(key))).drop(
            "_known"
        )
    orphans = lines.unpivot(
        ["order_id", ORDER_DATE, "order_qty"],
        list(dimensions),
        "key_column",
        "key_value",
    ).filter(F.col("key_value").isNotNull())
    is_product = F.col("key_column") == "product_id"
    is_placeholder = is_product & F.col("key_value").isin(*PLACEHOLDER_IDS)
    return orphans.groupBy("key_column", "key_value").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("order_qty").alias("units"),
        F.min(ORDER_DATE).alias("first_date"),
        F.max(ORDER_DATE).alias("last_date"),
        is_placeholder.alias("is_placeholder"),
    )


def find_code_collisions(products: DataFrame) -> DataFrame:
    """Find products whose name-derived code is shared with another product id."""
    with_code = products.dropna(subset=["product_id", "product_code"])
    collisions = (
        with_code.groupBy("product_code")
        .agg(
            F.count("*").alias("id_count"),
            F.min("product_id").alias("first_product_id"),
        )
        .filter("id_count > 1")
    )
    return join_dimension(with_code, collisions, ["product_code"], how="inner").select(
        "product_id", "product_code", "product", "id_count", "first_product_id"
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most duplicated ``(order_id, product_id)`` pairs in silver.

    These duplicates violate the uniqueness of the fact table's line id.
    """
    return find_top_duplicate_keys(
        open_layers(spark, data_dir).silver_orders, ["order_id", "product_id"]
    )


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer, product and order keys before and after cleaning."""
    layers = open_layers(spark, data_dir)
    return profile_keys(
        [
            ("raw_customers", layers.extract("raw_customers"), "customer_id"),
            ("silver_customers", layers.silver_customers, "customer_id"),
            ("raw_products", layers.extract("raw_products"), "product_id"),
            ("silver_products", layers.silver_products, "product_id"),
            ("raw_orders", layers.extract("raw_orders"), "order_id"),
            ("silver_orders", layers.silver_orders, "order_id"),
        ]
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned customer and product ids in silver orders, flagging known placeholders."""
    layers = open_layers(spark, data_dir)
    return find_orphans(
        layers.silver_orders, layers.silver_customers, layers.silver_products
    )


def product_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that share a code, which makes the code unsafe as a join key."""
    return find_code_collisions(open_layers(spark, data_dir).silver_products)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Report heavy hitters among the raw customer and product ids in bronze orders."""
    orders = open_layers(spark, data_dir).extract("raw_orders")
    heavy_hitters = find_heavy_hitters(orders, ["customer_id", "product_id"], min_share)
    return heavy_hitters.withColumnRenamed("row_count", "row_estimate")
