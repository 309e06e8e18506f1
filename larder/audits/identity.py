"""Entity resolution for product and customer ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layers import open_layers
from larder.operators.graph import find_connected_components, build_edges_by_shared_key
from larder.operators.similarity import build_edges_within_one_edit
from larder.plans.products import fix_spelling
from larder.session import materialize


def group_reissued_products(bronze_products: DataFrame) -> DataFrame:
    """Group product ids that are connected by a shared current or historical name."""
    with_id = bronze_products.filter(F.col("product_id").isNotNull())
    names = with_id.select(
        "product_id", fix_spelling(F.col("product_name")).alias("name")
    )
    edges = build_edges_by_shared_key(
        names.filter(F.col("name") != ""), "product_id", ["name"]
    )
    return find_connected_components(with_id.select("product_id").distinct(), edges)


def group_similar_customers(customers: DataFrame) -> DataFrame:
    """Group same-city customers with names within edit distance 1, ignoring case and spacing."""
    normalised = materialize(
        customers.filter(F.col("customer_id").isNotNull()).select(
            F.col("customer_id").cast("bigint"),
            "city",
            F.translate(F.lower("customer_name"), " \t", "").alias("name"),
        )
    )
    candidates = normalised.filter(F.col("city").isNotNull() & (F.col("name") != ""))
    edges = build_edges_within_one_edit(
        candidates, "customer_id", "name", within="city"
    )
    groups = find_connected_components(normalised.select("customer_id"), edges)
    string_casts = {
        key: F.col(key).cast("string") for key in ("customer_id", "group_id")
    }
    return groups.withColumns(string_casts)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of ids that refer to the same reissued or renamed product."""
    return group_reissued_products(open_layers(spark, data_dir).extract("raw_products"))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of ids that are likely duplicate registrations of the same customer."""
    return group_similar_customers(open_layers(spark, data_dir).silver_customers)
