"""Compare queries that cannot be expressed in SQL with brute-force Python implementations."""

import math
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from aislewise.queries import catalog, sales, streams, users
from tests import brute_force as plain
from tests.support import assert_same_rows, read_rows, collect_rows

ARRIVAL_COLUMNS = {
    "catalog_responses": "fetched_at",
    "order_files": "landed_at",
    "db_orders": "recorded_at",
}


def read_stored_products(folder):
    return plain.to_product_tuples(read_rows(folder, "product_details"))


def read_stored_labels(folder):
    return [
        (row["user_id"], row["user_category"])
        for row in read_rows(folder, "user_category")
    ]


def file_orders(folder):
    return plain.file_orders(read_rows(folder, "order_files"))


def database_orders(folder):
    return plain.database_orders(read_rows(folder, "db_orders"))


def count_ordered_names(folder) -> Counter:
    baskets = (row["order_detail"] or "" for row in read_rows(folder, "db_orders"))
    names = (
        item.split("|")[0].strip() for basket in baskets for item in basket.split("~")
    )
    return Counter(filter(None, names))


def find_close_matches_for_unknown_names(folder) -> dict[str, list]:
    candidates = plain.Catalog(read_stored_products(folder)).names
    known = set(map(str.upper, candidates))
    unknown = (
        name for name in count_ordered_names(folder) if name.upper() not in known
    )
    return {
        name: plain.close_names(name, candidates)
        for name in unknown
        if len(name) <= 200
    }


def collect_sets_by(folder, key_col, value_col, normalize) -> dict[str, set]:
    lines = read_rows(folder, "order_details")
    non_null = (
        line
        for line in lines
        if line[key_col] is not None and line[value_col] is not None
    )
    groups = plain.group_by(non_null, lambda line: line[key_col])
    return {
        key: {normalize(line[value_col]) for line in group}
        for key, group in groups.items()
    }


def assert_new_surrogate_keys(keys, folder, table):
    existing_keys = [next(iter(row.values())) for row in read_rows(folder, table)]
    assert len(set(keys)) == len(keys)
    assert all(key > max(existing_keys, default=0) for key in sorted(keys)[:1])


@cache
def after_full_load(folder):
    initial_tables = {
        "product_details": read_stored_products(folder),
        "order_details": plain.to_lines(read_rows(folder, "order_details")),
        "staging_user_category": plain.to_history_rows(
            read_rows(folder, "staging_user_category")
        ),
        "user_category": read_stored_labels(folder),
    }
    sources = (read_rows(folder, name) for name in ARRIVAL_COLUMNS)
    return plain.load(initial_tables, *sources)


def test_catalog_refresh(spark, any_dir):
    items = set(plain.kept_items(read_rows(any_dir, "catalog_responses")))
    stored = [tuple(row.values()) for row in read_rows(any_dir, "product_details")]
    known = set(read_stored_products(any_dir))
    result = collect_rows(catalog.catalog_refresh(spark, any_dir))
    upserted = [row for row in result if row[-1] != "kept"]
    assert_same_rows(
        (row[:-1] for row in result if row[-1] == "kept"),
        (row for row in stored if row[1:] not in items),
    )
    assert_same_rows(
        (row[1:] for row in upserted),
        ((*item, "replaced" if item in known else "inserted") for item in items),
    )
    assert_new_surrogate_keys([row[0] for row in upserted], any_dir, "product_details")


def test_catalog_discovery(spark, any_dir):
    staged = plain.Catalog(
        plain.to_product_tuples(read_rows(any_dir, "staging_product_details"))
    )
    pairs = {
        (row["product"], row["aisle"])
        for row in read_rows(any_dir, "staging_order_details")
    }
    result = collect_rows(catalog.catalog_discovery(spark, any_dir))
    expected = [(*pair, None) for pair in pairs if not staged.matches(*pair)]
    assert_same_rows((row[1:] for row in result), expected)
    assert_new_surrogate_keys(
        [row[0] for row in result], any_dir, "staging_product_details"
    )


def test_stream_order_file_ingest_matches_batch_load(spark, load_dir):
    expected = plain.build_staged_lines(
        file_orders(load_dir), read_stored_products(load_dir)
    )
    result = collect_rows(streams.stream_order_file_ingest(spark, load_dir))
    assert_same_rows((row[1:] for row in result), (line[:-1] for line in expected))
    assert len({row[0] for row in result} - {None}) == len(result)


def test_incoming_user_categories(spark, load_dir):
    pending_orders = file_orders(load_dir) + database_orders(load_dir)
    lines = plain.build_staged_lines(pending_orders, read_stored_products(load_dir))
    expected = plain.categories(plain.compute_bucket_totals(lines)).items()
    assert_same_rows(users.incoming_user_categories(spark, load_dir), expected)


def test_fuzzy_name_repair(spark, any_dir):
    expected = [
        (name, *(matches[0][::-1] if matches else (None, None)))
        for name, matches in find_close_matches_for_unknown_names(any_dir).items()
    ]
    assert_same_rows(catalog.fuzzy_name_repair(spark, any_dir), expected)


def test_fuzzy_name_candidates(spark, any_dir):
    n_items = count_ordered_names(any_dir)
    expected = [
        (name, rank, candidate, score, n_items[name])
        for name, matches in find_close_matches_for_unknown_names(any_dir).items()
        for rank, (score, candidate) in enumerate(matches[:3], start=1)
    ]
    assert_same_rows(catalog.fuzzy_name_candidates(spark, any_dir), expected)


def test_approx_name_repair_miss_rate_is_within_tolerance(spark, any_dir):
    matches = find_close_matches_for_unknown_names(any_dir)
    result = collect_rows(catalog.approx_name_repair(spark, any_dir))
    assert sorted(name for name, _, _ in result) == sorted(matches)
    for name, candidate, score in result:
        assert (score, candidate) in (matches[name] or [(None, None)])
    repairable = [(name, score) for name, _, score in result if matches[name]]
    misses = sum(score < matches[name][0][0] for name, score in repairable)
    assert misses <= math.ceil(0.05 * len(repairable))


def is_one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    pos = next(
        (index for index, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), len(b)
    )
    if len(a) > len(b):
        return a[pos + 1 :] == b[pos:]
    return (
        a[pos + 1 :] == b[pos + 1 :] or a[pos : pos + 2][::-1] + a[pos + 2 :] == b[pos:]
    )


def test_product_name_clusters(spark, any_dir):
    n_items = Counter(name.upper() for name in count_ordered_names(any_dir).elements())
    known = {
        (name or "").strip().upper() for name, _, _ in read_stored_products(any_dir)
    } - {""}
    clusters = {spelling: {spelling} for spelling in n_items.keys() | known}
    for a, b in combinations(list(clusters), 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    def sort_key(spelling):
        return spelling not in known, -n_items[spelling], spelling

    expected = [
        (
            spelling,
            n_items[spelling],
            spelling in known,
            min(cluster, key=sort_key),
            len(cluster),
        )
        for spelling, cluster in clusters.items()
    ]
    assert_same_rows(catalog.product_name_clusters(spark, any_dir), expected)


def test_user_bucket_totals(spark, any_dir):
    lines = plain.to_lines(read_rows(any_dir, "staging_order_details"))
    bucket_departments = set().union(
        *(departments for _, _, departments in plain.CATEGORIES)
    )
    groups = plain.group_by(
        (line for line in lines if line.department is not None),
        lambda line: (line.user_id, line.department.lower() in bucket_departments),
    )
    expected = [
        (
            user,
            *buckets,
            plain.total(line.quantity for line in groups[user, False]),
            total,
        )
        for user, *buckets, total in plain.compute_bucket_totals(lines)
    ]
    result = collect_rows(users.user_bucket_totals(spark, any_dir))
    assert_same_rows((row[1:] for row in result), expected)
    assert_new_surrogate_keys(
        [row[0] for row in result], any_dir, "staging_user_category"
    )


def test_user_category_refresh(spark, any_dir):
    history = plain.to_history_rows(read_rows(any_dir, "staging_user_category"))
    history += plain.compute_bucket_totals(
        plain.to_lines(read_rows(any_dir, "staging_order_details"))
    )
    expected = plain.upsert_labels(
        read_stored_labels(any_dir), plain.categories(history)
    )
    result = collect_rows(users.user_category_refresh(spark, any_dir))
    assert_same_rows((row[1:] for row in result), expected)
    assert_same_rows(
        (row[:2] for row in result if row[3] != "inserted"),
        (
            (row["user_category_key"], row["user_id"])
            for row in read_rows(any_dir, "user_category")
        ),
    )
    assert_new_surrogate_keys(
        [row[0] for row in result if row[3] == "inserted"], any_dir, "user_category"
    )


def test_approx_basket_quartiles(spark, any_dir):
    lines = [
        line
        for line in plain.to_lines(read_rows(any_dir, "order_details"))
        if None not in (line.order_dow, line.quantity)
        and line.days_since_prior_order not in (None, 8, 9)
    ]
    groups = plain.group_by(
        lines, lambda line: (line.order_dow, line.days_since_prior_order)
    )
    result = collect_rows(users.approx_basket_quartiles(spark, any_dir))
    assert sorted(row[:2] for row in result) == sorted(groups)
    for weekday, days, _, n, *estimates in result:
        baskets = plain.group_by(
            groups[weekday, days], lambda line: line.order_id
        ).values()
        sizes = sorted(
            float(sum(line.quantity for line in basket)) for basket in baskets
        )
        assert n == len(sizes)
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.25, 0.5, 0.75), estimates):
            low = max(math.floor((p - 0.01) * n), 1)
            high = min(math.ceil((p + 0.01) * n) + 1, n)
            assert sizes[low - 1] <= estimate <= sizes[high - 1]


def test_approx_distinct_buyers(spark, any_dir):
    lines = (
        line
        for line in read_rows(any_dir, "order_details")
        if line["user_id"] is not None
    )
    groups = plain.group_by(
        lines,
        lambda line: (
            line["department"] and line["department"].lower(),
            line["load_id"],
        ),
    )
    buyers = {key: {line["user_id"] for line in group} for key, group in groups.items()}
    result = collect_rows(sales.approx_distinct_buyers(spark, any_dir))
    assert_same_rows(
        (row[:3] for row in result),
        ((*key, len(group)) for key, group in groups.items()),
    )
    for department, load_id, _, n_in_load, n_to_date in result:
        id_sets = (
            ids
            for key, ids in buyers.items()
            if key[0] == department and key[1] <= load_id
        )
        assert n_in_load == pytest.approx(
            len(buyers[department, load_id]), rel=0.05, abs=2
        )
        assert n_to_date == pytest.approx(len(set().union(*id_sets)), rel=0.05, abs=2)


def test_frequent_aisle_sets(spark, any_dir):
    baskets = list(collect_sets_by(any_dir, "order_id", "aisle", str.lower).values())

    def mine_itemsets(prefix, prefix_baskets, aisles):
        for index, aisle in enumerate(aisles):
            matching = [basket for basket in prefix_baskets if aisle in basket]
            if len(matching) >= 10 and len(matching) * 100 >= len(baskets):
                yield [*prefix, aisle], len(prefix) + 1, len(matching), len(
                    matching
                ) / len(baskets)
                yield from mine_itemsets(
                    [*prefix, aisle], matching, aisles[index + 1 :]
                )

    expected = mine_itemsets([], baskets, sorted(set().union(*baskets)))
    assert_same_rows(sales.frequent_aisle_sets(spark, any_dir), expected)


def test_product_copurchase_rank(spark, any_dir):
    baskets = collect_sets_by(any_dir, "order_id", "product", str.upper).values()
    index = {product: i for i, product in enumerate(set().union(*baskets))}
    n = max(len(index), 1)
    weights = np.zeros((n, n))
    for basket in baskets:
        members = [index[product] for product in basket]
        weights[np.ix_(members, members)] += 1
    np.fill_diagonal(weights, 0)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n)
    scores = np.full(n, 1 / n)
    for _ in range(20):
        scores = 0.15 / n + 0.85 * scores @ transitions
    expected = zip(index, np.count_nonzero(weights, axis=1).tolist(), scores.tolist())
    assert_same_rows(sales.product_copurchase_rank(spark, any_dir), expected)


def test_approx_similar_shoppers(spark, any_dir):
    purchases = collect_sets_by(any_dir, "user_id", "product", str.upper)
    exact_pairs = set()
    for a, b in combinations(
        sorted(user for user in purchases if len(purchases[user]) >= 5), 2
    ):
        overlap = len(purchases[a] & purchases[b])
        jaccard = overlap / (len(purchases[a]) + len(purchases[b]) - overlap)
        if jaccard >= 0.4:
            exact_pairs.add((a, b, overlap, jaccard))
    result = collect_rows(sales.approx_similar_shoppers(spark, any_dir))
    assert len(set(result)) == len(result)
    assert set(result) <= exact_pairs
    assert len(exact_pairs) - len(result) <= math.ceil(0.1 * len(exact_pairs))
