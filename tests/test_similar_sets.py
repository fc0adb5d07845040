"""Tests for the similarity join on sets too large for a narrow bitmap filter to distinguish."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from aislewise.functions.overlaps import find_overlaps_in_tile
from aislewise.operators import similar_sets
from aislewise.storage.scratch import materialize
from tests.support import assert_same_rows


def test_dissimilar_pairs_are_not_materialized(spark, monkeypatch):
    sets = [set(random.Random(seed).sample(range(3000), 300)) for seed in range(60)]
    sets.append(set(sorted(sets[0])[:120]))
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    memberships = spark.createDataFrame(rows, "owner int, item int")
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(similar_sets, "materialize", spy_materialize)
    actual = similar_sets.find_similar_sets(
        memberships.withColumn("item", xxhash64("item")), 0.4
    )
    assert_same_rows(actual, [(0, 60, 120, 0.4)])
    assert [df.count() for df in materialized_dfs if "set_id_a" in df.columns] == [1]


@pytest.mark.parametrize("sides", [(0,), (-1, 1)])
@pytest.mark.parametrize(("n_sets", "n_items"), [(1200, 30), (200, 400), (30, 20_000)])
def test_tile_overlaps_match_brute_force(n_sets, n_items, sides):
    rng = random.Random(n_sets)
    tails = [
        set(rng.sample(range(n_items), rng.randint(1, n_items))) for _ in range(n_sets)
    ]
    sizes = [len(tail) + rng.randint(0, len(tail)) for tail in tails]
    side = rng.choices(sides, k=n_sets)
    tile = {
        "set_id": range(n_sets),
        "size": sizes,
        "side": side,
        "tail": [*map(sorted, tails)],
    }
    overlaps = (
        (a, b, len(tails[a] & tails[b])) for a, b in combinations(range(n_sets), 2)
    )
    expected = [
        (a, b, overlap)
        for a, b, overlap in overlaps
        if side[a] + side[b] == 0 and overlap / (sizes[a] + sizes[b] - overlap) >= 0.4
    ]
    actual = find_overlaps_in_tile(pa.table(tile), 0.4)
    assert expected and sorted(zip(*actual.to_pydict().values())) == expected
