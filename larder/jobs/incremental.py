"""Plan incremental refreshes of derived tables from changes in their inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.operators.columns import union_all
from larder.operators.joins import join_dimension, semi_join
from larder.operators.merge import find_keys_with_changed_min
from larder.session import materialize
from larder.sources.extracts import INGEST_COLUMNS
from larder.sources.tables import Table


@dataclass(frozen=True)
class RefreshPlan:
    """The ``stale`` keys of a target table and the inputs needed to recompute them."""

    target: Table
    grain: Sequence[str]
    stale: DataFrame
    facts: DataFrame
    dimensions: list[DataFrame]
    progress: dict[str, int]

    def write(self, rows: DataFrame) -> None:
        """Replace the stale keys' rows with ``rows``, deleting keys that have no new row."""
        self.target.replace_keys(self.stale, self.grain, rows, self.progress)


def plan_refresh(
    target: Table,
    grain: Sequence[str],
    facts: Table,
    min_by_columns: Sequence[str] = (),
    **dimensions: Table,
) -> RefreshPlan | None:
    """Return the refresh plan for ``target``, or ``None`` if it is up to date.

    A ``grain`` key is stale if its facts changed since the last refresh or reference a changed
    dimension row. Pass each dimension as a keyword argument named after its join key. All inputs
    are pinned to their current versions.

    If the target keeps only the minimum fact per key, list all other fact columns it uses in
    ``min_by_columns``, in sort order. Fact changes that do not affect the minimum are then ignored.
    """
    inputs = (facts, *dimensions.values())
    processed = target.progress
    latest = {table.name: table.version for table in inputs}
    is_incremental = latest.keys() <= processed.keys()
    if is_incremental and not any(
        t.changed_months(processed[t.name], latest[t.name]) for t in inputs
    ):
        return None
    facts_df = stale_keys = facts.read(latest[facts.name])
    if is_incremental:

        def read_changes(table: Table) -> DataFrame:
            return table.changes(
                processed[table.name],
                view=_drop_ingest_metadata,
                until=latest[table.name],
            )

        if min_by_columns:
            # Files shared by both versions cannot cause a key's minimum to change.
            differing = facts.read_differing(processed[facts.name], latest[facts.name])
            changed_df = find_keys_with_changed_min(*differing, grain, min_by_columns)
        else:
            changed_df = read_changes(facts)
        affected_dfs = [changed_df] + [
            join_dimension(
                facts_df, read_changes(table).select(key), [key], how="left_semi"
            )
            for key, table in dimensions.items()
            if processed[table.name] != latest[table.name]
        ]
        stale_keys = materialize(
            union_all(df.select(*grain) for df in affected_dfs).distinct()
        )
        facts_df = semi_join(
            facts.read(latest[facts.name], facts.months_of(stale_keys)),
            stale_keys,
            grain,
        )
    dimension_dfs = [table.read(latest[table.name]) for table in dimensions.values()]
    return RefreshPlan(target, grain, stale_keys, facts_df, dimension_dfs, latest)


def _drop_ingest_metadata(rows: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns, which change even when identical data is redelivered."""
    return rows.drop(*INGEST_COLUMNS)
