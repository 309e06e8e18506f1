"""Check connected components, fuzzy name matching and frequent pairs against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from larder.operators import graph
from larder.operators.baskets import frequent_pairs
from larder.operators.graph import find_connected_components, build_edges_by_shared_key
from larder.operators.similarity import build_edges_within_one_edit
from tests.helpers import row_multiset, make_df


def reference_connected_components(ids, edges) -> Counter:
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return row_multiset(
        (id_, min(members), len(members)) for id_, members in components.items()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("link_count", [0, 60, 130, 400])
def test_connected_components_match_reference_on_random_graphs(link_count):
    rng = random.Random(link_count)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(link_count)] * 2
    edges.append((5, 5))
    result = find_connected_components(
        make_df("id int", zip(range(200))), make_df("a int, b int", edges)
    )
    assert row_multiset(result) == reference_connected_components(range(200), edges)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_path_graph_converges_in_few_iterations(monkeypatch, shuffled):
    ids = random.Random(0).sample(range(2000), 2000) if shuffled else list(range(2000))
    materialize_calls = []
    materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    result = find_connected_components(
        make_df("id int", zip(ids)), make_df("a int, b int", pairwise(ids))
    )
    assert row_multiset(result) == row_multiset((id_, 0, 2000) for id_ in ids)
    assert len(materialize_calls) <= 14


def test_hot_key_produces_linear_number_of_edges(spark):
    df = spark.range(50_000).withColumn("name", F.lit("same"))
    edges = build_edges_by_shared_key(df, "id", ["name"])
    assert edges.count() == 49_999
    assert row_multiset(
        find_connected_components(df.select("id"), edges).drop("id").distinct()
    ) == row_multiset([(0, 50_000)])


def test_names_within_one_edit_form_same_components_as_brute_force():
    rng = random.Random(2)
    names = [
        "".join(rng.choices("abé\U0001f36b", k=rng.randint(1, 7))) for _ in range(150)
    ]
    long_name = "".join(rng.choices("abc", k=150))
    names += [
        long_name,
        long_name[:70] + long_name[71:],
        long_name[:-1] + "é",
        "é" + long_name,
        long_name[2:],
        long_name[:9] + "éé" + long_name[11:],
    ]
    shops = [(index, "xy"[index < 50], name) for index, name in enumerate(names)]
    reference_edges = [
        (a[0], b[0])
        for a, b in combinations(shops, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 1
    ]
    df = make_df("id int, city string, name string", shops)
    edges = row_multiset(build_edges_within_one_edit(df, "id", "name", within="city"))
    assert {(low, high) for high, low in edges} <= set(reference_edges)
    assert reference_connected_components(
        range(len(shops)), edges
    ) == reference_connected_components(range(len(shops)), reference_edges)


def test_very_long_names_are_compared_without_truncation():
    long_name = "".join(random.Random(4).choices("abé", k=60_000))
    names = [long_name, long_name[:30_000] + long_name[30_001:], long_name[:-2] + "xy"]
    df = make_df(
        "id int, city string, name string",
        [(i, "x", name) for i, name in enumerate(names)],
    )
    assert set(
        row_multiset(build_edges_within_one_edit(df, "id", "name", within="city"))
    ) == {(1, 0)}


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 256), (3, 4), (2, 1), (1, 4), (5, 8)]
)
def test_frequent_pairs_match_brute_force_counts(min_baskets, block_size):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(30), size)
        for size in [1, 2, 3, 4, 5, 9] * 8 + [20, 25, 30, 30]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = make_df(
        "basket int, item int",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )
    result = frequent_pairs(basket_items, ["basket"], "item", min_baskets, block_size)
    assert row_multiset(result) == row_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_pair_counts_stay_exact_when_large_baskets_exceed_exclusion_limit():
    rng = random.Random(5)
    baskets = [rng.sample(range(90), rng.randint(1, 8)) for _ in range(150)] + [
        [0, 1, 999]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    result = frequent_pairs(
        make_df("basket int, item int", rows), ["basket"], "item", 2, block_size=2
    )
    assert row_multiset(result) == row_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    """Enumerating every item pair in the two large baskets would produce ten billion rows."""
    large_baskets = spark.range(100_000).select(
        F.explode(F.lit([0, 1])).alias("basket"), F.col("id").alias("item")
    )
    basket_items = large_baskets.union(
        make_df("basket int, item bigint", [(2, 7), (2, 99)])
    )
    assert row_multiset(
        frequent_pairs(basket_items, ["basket"], "item", 3)
    ) == row_multiset([(7, 99, 3)])
