"""Rules for deduplicating and classifying product extracts into one row per product id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import is_digits, parenthesised, quoted, replace_exact
from larder.operators.dedup import merge_partial_updates
from larder.sources.extracts import FILE_COLUMNS

# The parent company's division for each category, and the default for unmapped categories.
DIVISIONS = {
    "Energy Bars": "Nutrition Bars",
    "Protein Bars": "Nutrition Bars",
    "Granola & Cereals": "Breakfast Foods",
    "Recovery Dairy": "Dairy & Recovery",
    "Healthy Snacks": "Healthy Snacks",
    "Electrolyte Mix": "Hydration & Electrolytes",
}
OTHER_DIVISION = "Other"

# The ids that the order system uses for products that are not in the catalogue.
PLACEHOLDER_IDS = ("88888888", "99999999")

# Raw columns that order a product's rows for deduplication; the highest takes precedence.
VERSION_ORDER = ("read_timestamp", "file_name", "product_name", "category")


def fix_spelling(text: Column) -> Column:
    """Correct the catalogue's recurring misspelling of "Protein"."""
    return F.regexp_replace(text, "(?i)protien", "Protein")


def clean_products(bronze_df: DataFrame) -> DataFrame:
    """Build silver products: the latest row per id, with its division, variant and code.

    ``product_code`` is a hash of the name. Reissued products share a code, so ``product_id`` is
    the join key.
    """
    latest_df = merge_partial_updates(
        bronze_df, ["product_id"], VERSION_ORDER, FILE_COLUMNS
    )
    product_id = F.col("product_id").cast("string")
    product = fix_spelling(F.col("product_name"))
    category = fix_spelling(F.initcap("category"))
    derived_columns = {
        "product_id": product_id,
        "product_code": F.sha2(product, 256),
        "product": product,
        "variant": parenthesised(product),
        "category": category,
        "division": replace_exact(category, DIVISIONS, F.lit(OTHER_DIVISION)),
        "is_valid_product_id": is_digits(product_id),
    }
    other_columns = [
        quoted(name)
        for name in latest_df.columns
        if name not in (*derived_columns, "product_name")
    ]
    return latest_df.select(
        *[expr.alias(name) for name, expr in derived_columns.items()], *other_columns
    )
