"""Cleaning and deduplication rules that turn customer extracts into one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import null_unless_allowed, replace_exact
from larder.operators.dedup import merge_partial_updates
from larder.operators.joins import join_dimension
from larder.sources.extracts import FILE_COLUMNS

# Supported cities and their known misspellings.
CITIES = ("Bengaluru", "Hyderabad", "New Delhi")
CITY_TYPOS = {
    "Bengaluruu": "Bengaluru",
    "Bengalore": "Bengaluru",
    "Hyderabadd": "Hyderabad",
    "Hyderbad": "Hyderabad",
    "NewDelhi": "New Delhi",
    "NewDheli": "New Delhi",
    "NewDelhee": "New Delhi",
}

# Constant attributes that the parent company assigns to all customers of this seller.
PARENT_ATTRIBUTES = {
    "market": "India",
    "platform": "Sports Bar",
    "channel": "Acquisition",
}

# Placeholder shown in reports for a missing location.
UNKNOWN = "Unknown"

# Raw columns that order a customer's versions; the highest-sorting row takes precedence.
VERSION_ORDER = ("read_timestamp", "file_name", "customer_name", "city")


def normalise_customers(df: DataFrame) -> DataFrame:
    """Trim and title-case names, correct known city typos and set unsupported cities to null."""
    city = F.col("city")
    return df.withColumns(
        {
            "customer_name": F.initcap(F.trim("customer_name")),
            "city": null_unless_allowed(
                replace_exact(city, CITY_TYPOS, default=city), CITIES
            ),
        }
    )


def apply_city_fixes(customers: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fill null cities from the manual corrections, using the minimum value if entries conflict."""
    cast_customer_id = F.col("customer_id").try_cast(
        customers.schema["customer_id"].dataType
    )
    fixes = fixes.withColumn("customer_id", cast_customer_id)
    deduplicated_fixes = fixes.groupBy("customer_id").agg(
        F.min("fixed_city").alias("_fix")
    )
    joined_df = join_dimension(customers, deduplicated_fixes, ["customer_id"])
    return joined_df.withColumn("city", F.coalesce("city", "_fix")).drop("_fix")


def clean_customers(
    bronze: DataFrame, city_fixes: DataFrame | None = None
) -> DataFrame:
    """Build silver customers: the latest row per id, normalised, with parent company attributes."""
    customers = normalise_customers(
        merge_partial_updates(bronze, ["customer_id"], VERSION_ORDER, FILE_COLUMNS)
    )
    if city_fixes is not None:
        customers = apply_city_fixes(customers, city_fixes)
    return customers.withColumns(
        {
            "customer_id": F.col("customer_id").cast("string"),
            "customer": F.concat_ws(
                "-", "customer_name", F.coalesce("city", F.lit(UNKNOWN))
            ),
            **{name: F.lit(value) for name, value in PARENT_ATTRIBUTES.items()},
        }
    )
