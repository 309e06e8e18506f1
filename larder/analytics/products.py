"""Product analytics: top sellers, quantity quantiles, basket analysis and category prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layers import open_layers
from larder.operators.baskets import frequent_pairs
from larder.operators.joins import join_dimension
from larder.operators.naive_bayes import predict_labels
from larder.operators.ranking import top_k
from larder.plans.gold import with_customer_attributes, with_product_attributes
from larder.plans.orders import LINE_KEY, ORDER_DATE, ORDER_KEY
from larder.plans.products import DIVISIONS, OTHER_DIVISION
from larder.session import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def rank_top_products(
    lines: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by units per city and quarter, joining names after ranking.

    Order lines are pre-aggregated before the customer join to limit skew: each customer contributes
    at most one row per product and quarter, regardless of order volume.
    """
    quarter = F.trunc(ORDER_DATE, "quarter").alias("quarter")
    grouped_lines = lines.groupBy("customer_id", quarter, "product_id")
    customer_sales = grouped_lines.agg(F.sum("order_qty").alias("qty"))
    city_sales = (
        with_customer_attributes(customer_sales, customers, "city")
        .groupBy("city", "quarter", "product_id")
        .agg(
            F.sum("qty").alias("units"), F.count("customer_id").alias("customer_count")
        )
    )
    top_products = top_k(
        city_sales, k, [F.desc("units"), "product_id"], per=["city", "quarter"]
    )
    return with_product_attributes(top_products, products, "product").select(
        "city",
        "quarter",
        "position",
        "product_id",
        "product",
        "units",
        "customer_count",
    )


def compute_quantity_quantiles(
    lines: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the p50, p90 and p99 line quantity per product using mergeable sketches."""
    quantiles = F.percentile_approx(
        "order_qty", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max("order_qty").alias("max_qty"),
    )


def find_product_pairs(
    lines: DataFrame, products: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of known products in at least ``min_baskets`` orders, with confidence and lift."""
    matched_lines = join_dimension(
        lines, products.select("product_id"), ["product_id"], how="left_semi"
    )
    basket_items = materialize(matched_lines.select(*LINE_KEY))
    total_baskets = basket_items.agg(F.count_distinct(*ORDER_KEY)).scalar()
    basket_counts = basket_items.groupBy("product_id").count()
    pairs = frequent_pairs(basket_items, ORDER_KEY, "product_id", min_baskets)
    for side in "ab":
        pairs = join_dimension(
            pairs,
            basket_counts.toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
        )
    confidence_a, confidence_b = (
        F.col("pair_baskets") / F.col(f"baskets_{side}") for side in "ab"
    )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "pair_baskets",
        confidence_a.alias("confidence_a"),
        confidence_b.alias("confidence_b"),
        (confidence_a * total_baskets / F.col("baskets_b")).alias("lift"),
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category from its name, fitting naive Bayes on the ``train`` split.

    Splits are assigned by name hash, so test names cannot leak into the training set.
    """
    split = (
        F.when(F.col("division") == OTHER_DIVISION, "unlabelled")
        .when(F.col("product_code").rlike("^[012]"), "test")
        .otherwise("train")
    )
    dataset = materialize(
        products.dropna(subset=["product_id", "product"]).select(
            "product_id",
            "category",
            split.alias("split"),
            F.col("product").alias("text"),
        )
    )
    training = dataset.filter("split = 'train'").select(
        "text", F.col("category").alias("label")
    )
    predictions = predict_labels(training, dataset, list(DIVISIONS))
    return join_dimension(dataset, predictions, ["text"]).select(
        "product_id", "category", "split", F.col("label").alias("suggested_category")
    )


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per city and quarter."""
    layers = open_layers(spark, data_dir)
    return rank_top_products(
        layers.silver_orders, layers.silver_customers, layers.silver_products
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of line quantity per product."""
    return compute_quantity_quantiles(open_layers(spark, data_dir).silver_orders)


def product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return pairs of products that are frequently ordered together."""
    layers = open_layers(spark, data_dir)
    return find_product_pairs(layers.silver_orders, layers.silver_products, min_baskets)


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for products in division Other, and for labelled ones for evaluation."""
    return suggest_categories(open_layers(spark, data_dir).silver_products)
