"""Connected components of undirected graphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_dimension
from larder.session import coalesce_output_files, materialize


def build_edges_by_shared_key(
    rows: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Connect IDs that share a non-null key, with an edge from each to the key's minimum ID.

    A key shared by ``n`` IDs produces O(n) edges rather than O(n^2).
    """
    min_ids_df = rows.groupBy(*keys).agg(F.min(id_column).alias("low"))
    edges = join_dimension(rows, min_ids_df, keys, how="inner").select(
        F.col(id_column).alias("high"), "low"
    )
    return edges.filter("high > low")


def find_connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id``, the minimum ID in each vertex's connected component, and ``group_size``.

    ``ids`` has one column of distinct vertex IDs. ``edges`` has two ID columns, in either order.
    """
    (id_column,) = ids.columns
    edges = contract_to_stars(edges)
    by_component = edges.groupBy(F.col("low").alias("group_id"))
    sizes_df = by_component.agg((F.count("*") + 1).alias("group_size"))
    components_df = join_dimension(
        ids, edges.withColumnRenamed("high", id_column), [id_column]
    ).select(id_column, F.coalesce("low", id_column).alias("group_id"))
    return join_dimension(
        components_df, sizes_df, ["group_id"], {"group_size": 1}
    ).select(id_column, "group_id", "group_size")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce each component to a star, with edges from each ID (``high``) to the minimum (``low``).

    This is the large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, a path of ``n`` vertices takes about
    ``log n`` iterations, and no task holds a vertex's adjacency list in memory.
    """
    edges = materialize(coalesce_output_files(_orient_edges(edges.toDF("high", "low"))))
    while not _is_star_forest(edges):
        edges = materialize(coalesce_output_files(_small_star(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.greatest("high", "low").alias("high"),
        F.least("high", "low").alias("low"),
    )
    return edges.select(*endpoints).filter("high > low").distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_dimension(edges, min_neighbours_df, ["low"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_dimension(
        edges, _find_min_neighbours(edges), ["high"], how="inner"
    )
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "id")
    )
    violates_star = (F.max("hangs") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("id")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
