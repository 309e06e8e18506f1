"""Customer analytics: history, RFM metrics, retention and segmentation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import month_index
from larder.functions.numbers import total
from larder.layers import open_layers
from larder.operators.dedup import latest_by
from larder.operators.joins import as_of_join, join_dimension
from larder.operators.kmeans import standardise_features, assign_clusters
from larder.operators.periods import build_validity_periods
from larder.plans.customers import VERSION_ORDER, normalise_customers
from larder.plans.gold import with_product_attributes
from larder.plans.orders import ORDER_COLUMNS, ORDER_DATE
from larder.session import materialize


def build_customer_versions(bronze_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's cleaned name and city."""
    with_id = bronze_customers.filter(F.col("customer_id").isNotNull())
    snapshots = normalise_customers(
        latest_by(with_id, ["customer_id", "read_timestamp"], VERSION_ORDER)
    )
    periods = build_validity_periods(
        snapshots, ["customer_id"], "read_timestamp", ["customer_name", "city"]
    )
    return periods.drop("previous").withColumns(
        {
            "customer_id": F.col("customer_id").cast("string"),
            "is_current": F.isnull("valid_to"),
        }
    )


def with_customer_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order line to its customer version as of the end of the order date.

    The customer attributes are null if no version existed yet.
    """
    dated_versions = versions.withColumn("known_on", F.to_date("valid_from"))
    latest_per_day = latest_by(dated_versions, ["customer_id", "known_on"], ["version"])
    return as_of_join(
        lines, latest_per_day, ["customer_id"], ORDER_DATE, "known_on"
    ).select(
        *ORDER_COLUMNS,
        F.col("version").alias("customer_version"),
        "customer_name",
        "city",
    )


def compute_customer_rfm(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute recency, frequency and revenue per known customer, including those with no orders."""
    metrics = {
        "order_count": F.count_distinct("order_id"),
        "product_count": F.count_distinct("product_id"),
        "units": F.sum("order_qty"),
        "revenue": F.sum("revenue"),
    }
    activity = fact.groupBy("customer_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.min(ORDER_DATE).alias("first_date"),
        F.max(ORDER_DATE).alias("last_date"),
    )
    known_customers = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "city"
    )
    return join_dimension(
        known_customers,
        _with_recency(activity),
        ["customer_id"],
        dict.fromkeys(metrics, 0),
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    customer_months = lines.select(
        "customer_id", F.trunc(ORDER_DATE, "month").alias("month")
    ).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    with_cohort = customer_months.withColumn("cohort_month", cohort_month)
    # This aggregation reduces the data to one row per (cohort_month, month).
    counts = materialize(with_cohort.groupBy("cohort_month", "month").count())
    all_months = F.sequence(
        "cohort_month", "last_month", F.make_ym_interval(months=F.lit(1))
    )
    month_spine = (
        counts.filter("month = cohort_month")
        .withColumn("last_month", counts.agg(F.max("month")).scalar())
        .withColumn("month", F.explode(all_months))
        .select("cohort_month", "month", F.col("count").alias("cohort_size"))
    )
    return join_dimension(
        month_spine, counts, ["cohort_month", "month"], {"count": 0}
    ).select(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).alias("months_since"),
        "cohort_size",
        F.col("count").alias("active_customers"),
        (F.col("count") / F.col("cohort_size")).alias("retention"),
    )


def estimate_active_customers(
    lines: DataFrame, products: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct active customers by division and month, with subtotals and a grand total.

    Each order line updates one HyperLogLog sketch of ``2 ** precision`` registers; the totals are
    unions of those sketches. The default precision gives a standard error below one percent.
    """
    sketch = F.hll_sketch_agg("customer_id", precision)
    sketches = (
        with_product_attributes(lines, products, "division")
        .groupBy("division", F.trunc(ORDER_DATE, "month").alias("month"))
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
    )
    return sketches.cube("division", "month").agg(
        total("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
    )


def segment_customers(lines: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster customers with k-means on log-scaled order count, mean quantity and recency."""
    activity = _with_recency(
        lines.groupBy("customer_id").agg(
            F.count_distinct("order_id").alias("order_count"),
            F.avg("order_qty").alias("mean_qty"),
            F.max(ORDER_DATE).alias("last_date"),
        )
    )
    measures = ("order_count", "mean_qty", "recency_days")
    features = {f"log_{name}": F.log1p(name) for name in measures}
    standardised = standardise_features(activity.withColumns(features), list(features))
    clustered = assign_clusters(standardised, list(features), num_segments, "segment")
    return clustered.select("customer_id", *measures, "segment")


def _with_recency(activity: DataFrame) -> DataFrame:
    """Add ``recency_days``, the days from each row's ``last_date`` to the maximum ``last_date``."""
    activity = materialize(activity)
    (latest_day,) = activity.agg(F.max(F.unix_date("last_date"))).first()
    return activity.withColumn(
        "recency_days", F.lit(latest_day) - F.unix_date("last_date")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension for point-in-time reporting."""
    return build_customer_versions(
        open_layers(spark, data_dir).extract("raw_customers")
    )


def orders_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with the customer's name and city as of the order date."""
    layers = open_layers(spark, data_dir)
    versions = build_customer_versions(layers.extract("raw_customers"))
    return with_customer_version(layers.silver_orders, versions)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics for each customer."""
    layers = open_layers(spark, data_dir)
    return compute_customer_rfm(layers.mart_fact_orders, layers.silver_customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retention rate of each customer cohort."""
    return compute_cohort_retention(open_layers(spark, data_dir).silver_orders)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate active customer counts by division and month, with totals."""
    layers = open_layers(spark, data_dir)
    return estimate_active_customers(layers.silver_orders, layers.silver_products)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with orders to one of four segments."""
    return segment_customers(open_layers(spark, data_dir).silver_orders)
