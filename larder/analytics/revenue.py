"""Revenue analytics: summary cube, growth, ABC classification and price-volume analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import month_index
from larder.functions.numbers import total
from larder.layers import open_layers
from larder.operators.cubes import cube_with_distinct_count
from larder.operators.joins import join_dimension
from larder.operators.ranking import with_running_totals
from larder.plans.gold import with_customer_attributes, with_product_attributes
from larder.plans.orders import ORDER_DATE
from larder.session import materialize


def _order_year() -> Column:
    return F.year(ORDER_DATE).alias("year")


def summarise_revenue(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate over all eight grouping sets of year, division and city; null marks a subtotal."""
    lines = with_product_attributes(
        with_customer_attributes(fact, customers, "city"), products, "division"
    )
    dimensions = ("year", "division", "city")
    counts = {"line_count": F.count("*"), "priced_lines": F.count("price_inr")}
    amounts = {"units": F.sum("order_qty"), "revenue": total("revenue")}
    cube = cube_with_distinct_count(
        lines.select("*", _order_year()),
        dimensions,
        counts | amounts,
        counted="order_id",
    )
    return cube.select(
        *dimensions, *counts, F.col("distinct_count").alias("order_count"), *amounts
    )


def compute_monthly_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per division, with MoM and YoY ratios."""
    revenue = total("revenue").alias("revenue")
    product_sales = fact.groupBy(
        "product_id", F.trunc(ORDER_DATE, "month").alias("month")
    ).agg(revenue)
    monthly = (
        with_product_attributes(product_sales, products, "division")
        .groupBy("division", "month")
        .agg(revenue)
    )
    month_window = Window.partitionBy("division").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("division", F.year("month")).orderBy("month")

    def growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("revenue", prior_revenue)

    return monthly.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window),
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
        }
    )


def classify_products(
    fact: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign yearly ABC classes based on the cumulative revenue share of higher-ranked products."""
    yearly = materialize(
        fact.groupBy(_order_year(), "product_id")
        .agg(F.round(F.sum("revenue"), 4).alias("revenue"))
        .filter("revenue > 0")
    )
    # Scale revenue to integers so sums are exact and class boundaries do not depend on summation
    # order. The factor is 1e4, reduced if needed to fit the year's top revenue in 24 digits.
    scale_factor = F.least(F.lit(1e4), 1e24 / F.max("revenue")).alias("units_per_rupee")
    with_scale = join_dimension(
        yearly, yearly.groupBy("year").agg(scale_factor), ["year"]
    )
    scaled_revenue = F.rint(F.col("revenue") * F.col("units_per_rupee")).try_cast(
        "decimal(26, 0)"
    )
    amounts = {"units": scaled_revenue, "products": F.lit(1)}
    ranked = with_running_totals(
        with_scale, ["year"], [F.desc("revenue"), "product_id"], amounts
    )

    def cumulative_share(include_current: bool) -> Column:
        running_total = F.col("running_units") - (
            0 if include_current else scaled_revenue
        )
        return F.try_divide(
            running_total.cast("double"), F.col("total_units").cast("double")
        )

    prior_share = cumulative_share(include_current=False)
    abc_class = (
        F.when(prior_share < a_share, "A")
        .when(prior_share < b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        *yearly.columns,
        F.col("running_products").alias("position"),
        cumulative_share(include_current=True).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def decompose_revenue_change(fact: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year revenue change into volume and price effects."""
    yearly = (
        fact.filter("price_inr > 0")
        .groupBy("product_id", _order_year())
        .agg(F.sum("order_qty").alias("units"), F.max("price_inr").alias("price_inr"))
    )
    prior_year_window = (
        Window.partitionBy("product_id").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior_year = yearly.withColumns(
        {
            "previous_units": F.max("units").over(prior_year_window),
            "previous_price": F.max("price_inr").over(prior_year_window),
        }
    )
    return with_prior_year.filter(F.col("previous_units").isNotNull()).selectExpr(
        "*",
        "(units - previous_units) * previous_price AS volume_effect",
        "(price_inr - previous_price) * units AS price_effect",
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the star schema by year, division and city, including all subtotals."""
    layers = open_layers(spark, data_dir)
    return summarise_revenue(
        layers.mart_fact_orders, layers.silver_customers, layers.silver_products
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per division with month-over-month and year-over-year ratios."""
    layers = open_layers(spark, data_dir)
    return compute_monthly_growth(layers.mart_fact_orders, layers.silver_products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class per year."""
    return classify_products(open_layers(spark, data_dir).mart_fact_orders)


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and volume components of each product's year-over-year revenue change."""
    return decompose_revenue_change(open_layers(spark, data_dir).mart_fact_orders)
