"""SCD Type 2 validity periods built from repeated observations of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_validity_periods(
    observations: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Collapse consecutive observations of a key with equal ``value_columns`` into one period.

    Each period has a 1-based ``version``, ``valid_from``, an exclusive ``valid_to`` (null for the
    current period) and a ``previous`` struct with the prior values. Comparisons are null-safe.

    Observations must be unique per key and time. This also bounds each window partition by the
    number of distinct times, regardless of how many raw rows the key had.
    """
    window = Window.partitionBy(*keys).orderBy(time_column)
    current_values = F.struct(*value_columns)
    changes = observations.withColumn(
        "previous", F.lag(current_values).over(window)
    ).filter(~current_values.eqNullSafe(F.col("previous")))
    return changes.select(
        *keys,
        F.row_number().over(window).alias("version"),
        *value_columns,
        F.col(time_column).alias("valid_from"),
        F.lead(time_column).over(window).alias("valid_to"),
        "previous",
    )
