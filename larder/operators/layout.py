"""Data layouts that let reads and merges skip most of a table's files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from larder.functions.text import quoted
from larder.operators.dedup import latest_by
from larder.operators.zorder import with_zorder_key

MONTH_COLUMN = "_month"
NULL_MONTH_PARTITION = 0
ROWS_PER_FILE = 4_000_000


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering settings applied to every write of a table.

    Attributes:
        month_of: date column used to partition the table by month, so that merges and reads
            for a date do not have to list the other partitions.
        cluster_by: columns to range-cluster by. The files of a write cover consecutive ranges.
        files: number of range partitions per write; by default Spark sizes them by bytes.
        zorder_by: columns to Z-order by, as an alternative to ``cluster_by``.
        disjoint: whether ranges must also be non-overlapping across writes. If so, a merge
            rewrites every month it touches; otherwise overlaps are left to compaction.
        as_computed: whether to skip rebalancing in a table partitioned only by month. This
            avoids shuffling wide rows, but leaves one file per task and month until the table
            is compacted.
    """

    month_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    files: int | None = None
    zorder_by: tuple[str, ...] = ()
    disjoint: bool = False
    as_computed: bool = False

    def month(self) -> Column:
        """Return a row's month partition value, such as 202501."""
        return F.expr(self.month_sql())

    def month_sql(self) -> str:
        if self.month_of is None:
            return str(NULL_MONTH_PARTITION)
        date_column = quoted(self.month_of)
        return f"coalesce(year({date_column}) * 100 + month({date_column}), {NULL_MONTH_PARTITION})"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows for writing, adding ``MONTH_COLUMN`` if partitioned by month.

        Z-ordering scans the input in advance, so the input should be cached or materialized.
        """
        if self.zorder_by:
            return self._zordered(df)
        prepared_df = self._filed(df)
        if self.cluster_by:
            return cluster_by_range(prepared_df, self._order(), self.files)
        # Rebalancing coalesces small months and splits large ones, avoiding one task per month.
        return (
            prepared_df.hint("rebalance", MONTH_COLUMN)
            if self.month_of and not self.as_computed
            else prepared_df
        )

    def gathers(self, keys: Sequence[str]) -> bool:
        """Return whether clustering can co-locate all rows with the same key."""
        return bool(self.cluster_by) and {self.month_of, *self.cluster_by} <= {
            None,
            *keys,
        }

    def arrange_latest(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Keep the latest row per key by ``order_by`` and apply the layout.

        Each key must have only a few rows. If the layout co-locates keys (see :meth:`gathers`),
        clustering and deduplication share one shuffle, which halves a merge's network traffic.
        """
        if not self.gathers(keys):
            return self.arrange(latest_by(df, keys, order_by))
        range_keys = list(dict.fromkeys([*self._order(), *keys]))
        partitioned_df = _repartition_by_range(self._filed(df), range_keys, self.files)
        return latest_by(partitioned_df, range_keys, order_by).sortWithinPartitions(
            *self._order()
        )

    def _zordered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by Z-order key, defaulting to several files per month.

        A single file per month would span the full range of the other columns.
        """
        month_counts = [
            count for _, count in df.groupBy(self.month().cast("int")).count().collect()
        ]
        num_files = self.files or max(
            1, 2 * len(month_counts), sum(month_counts) // ROWS_PER_FILE
        )
        keyed_df = with_zorder_key(df, self.zorder_by, "_zorder", sum(month_counts))
        return (
            Layout(self.month_of, ("_zorder",), num_files)
            .arrange(keyed_df)
            .drop("_zorder")
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH_COLUMN, self.month()) if self.month_of else df

    def _order(self) -> list[str]:
        return (
            [MONTH_COLUMN, *self.cluster_by] if self.month_of else list(self.cluster_by)
        )


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``columns`` into sorted partitions of similar size.

    The range key is salted with a row hash, so a skewed value is spread over adjacent partitions.
    Without ``num_partitions``, Spark sizes the partitions from the shuffled bytes.

    Ties are broken by the first other string or numeric column, usually an id. This keeps related
    rows together, so they compress better in files and in later shuffles.
    """
    range_keys = [*columns, F.xxhash64(*map(quoted, df.columns))]
    candidate_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, StringType | NumericType)
    ]
    tiebreakers = [
        quoted(field.name) for field in candidate_fields if field.name not in columns
    ][:1]
    return _repartition_by_range(df, range_keys, num_partitions).sortWithinPartitions(
        *columns, *tiebreakers
    )


def _repartition_by_range(
    df: DataFrame, range_keys: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    if num_partitions is None:
        return df.repartitionByRange(*range_keys)
    return df.repartitionByRange(num_partitions, *range_keys)
