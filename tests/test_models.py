"""Tests that models return well-formed results on any input and beat baselines on held-out data."""

import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from aislewise.models.departments import predict_departments
from aislewise.models.forecasts import predict_categories, predict_churn
from aislewise.models.recommendations import backtest, recommend_products
from aislewise.models.substitutes import find_substitutes
from aislewise.models.tastes import cluster_shoppers
from aislewise.queries import predictions
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    make_table_df,
    make_lines_df,
    read_rows,
    collect_rows,
)


def group_lines_by(snapshot_dir, column, normalize=str, table="order_details"):
    non_null_lines = (
        line for line in read_rows(snapshot_dir, table) if line[column] is not None
    )
    return plain.group_by(non_null_lines, lambda line: normalize(line[column]))


def get_train_test_split(lines):
    return (
        "test"
        if min(line["prod_order_details_key"] for line in lines) % 5 == 0
        else "train"
    )


def get_product_names(lines):
    return {line["product"].upper() for line in lines if line["product"] is not None}


def test_department_classifier(spark, any_dir, tables_dir):
    expected = []
    for product, lines in group_lines_by(any_dir, "product", str.upper).items():
        counts = Counter(
            row["department"].lower() for row in lines if row["department"] is not None
        )
        label = min(counts, key=lambda name: (-counts[name], name), default=None)
        expected.append(
            (
                product,
                label,
                "unlabelled" if label is None else get_train_test_split(lines),
            )
        )
    result = collect_rows(predictions.department_classifier(spark, any_dir))
    assert_same_rows((row[:3] for row in result), expected)
    assert {row[3] for row in result} <= {row[1] for row in result if row[2] == "train"}
    assert all(0 <= row[4] <= 1 for row in result)
    if any_dir == tables_dir:
        assert np.mean([row[1] == row[3] for row in result if row[2] == "test"]) >= 0.8


def test_shopper_clusters(spark, any_dir, tables_dir):
    quantities = {}
    for user, lines in group_lines_by(any_dir, "user_id").items():
        for line in lines:
            if line["department"] is not None and (line["add_to_cart_order"] or 0) > 0:
                user_quantities = quantities.setdefault(user, Counter())
                user_quantities[line["department"].lower()] += line["add_to_cart_order"]
    result = collect_rows(predictions.shopper_clusters(spark, any_dir))
    assert_same_rows(
        (row[:2] for row in result),
        ((user, quantities[user].total()) for user in quantities),
    )
    if not result:
        return

    departments = sorted(set().union(*quantities.values()))
    profiles = np.array(
        [
            [float(quantities[row[0]][dept] / row[1]) for dept in departments]
            for row in result
        ]
    )
    clusters = np.array([row[2] for row in result])
    assert set(clusters) == set(range(clusters.max() + 1)) and clusters.max() < 6
    centroids = np.array(
        [profiles[clusters == k].mean(axis=0) for k in range(clusters.max() + 1)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(result)), clusters]
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    if any_dir == tables_dir:
        assert (assigned_distances**2).sum() <= 0.75 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_product_recommendations(spark, any_dir, tables_dir):
    purchased = {
        user: get_product_names(lines)
        for user, lines in group_lines_by(any_dir, "user_id").items()
    }
    purchased = {user: products for user, products in purchased.items() if products}
    staged = group_lines_by(any_dir, "user_id", table="staging_order_details")
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    result = collect_rows(predictions.product_recommendations(spark, any_dir))
    recs_by_user = plain.group_by(sorted(result), lambda row: row[0])
    assert recs_by_user.keys() <= purchased.keys()

    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for user, products in purchased.items():
        staged_products, recs = get_product_names(staged[user]), recs_by_user[user]
        assert [row[1] for row in recs] == [
            *range(1, min(10, len(buyer_counts) - len(products)) + 1)
        ]
        assert len({row[2] for row in recs} & (buyer_counts.keys() - products)) == len(
            recs
        )
        assert [row[3] for row in recs] == sorted(
            (row[3] for row in recs), reverse=True
        )
        assert [row[4] for row in recs] == [row[2] in staged_products for row in recs]
        baseline_hits += len(
            staged_products & set(islice((p for p in popular if p not in products), 10))
        )
    if any_dir == tables_dir:
        assert sum(row[4] for row in result) > baseline_hits


def test_lapse_prediction(spark, any_dir, tables_dir):
    stored_orders = group_lines_by(any_dir, "order_id").keys() | {None}
    staged = group_lines_by(any_dir, "user_id", table="staging_order_details")

    def get_churn_label(user):
        gaps = sorted(
            (line["order_details_key"], line["days_since_prior_order"])
            for line in staged[user]
            if line["days_since_prior_order"] is not None
            and line["order_id"] not in stored_orders
        )
        return gaps[0][1] >= 20 if gaps else None

    result = collect_rows(predictions.lapse_prediction(spark, any_dir))
    expected = [
        (user, get_churn_label(user)) for user in group_lines_by(any_dir, "user_id")
    ]
    assert_same_rows(((row[0], row[2]) for row in result), expected)
    assert all(0 <= row[1] <= 1 for row in result)
    if any_dir == tables_dir:
        churned, retained = (
            [row[1] for row in result if row[2] is outcome] for outcome in (True, False)
        )
        assert (np.sign(np.subtract.outer(churned, retained)).mean() + 1) / 2 >= 0.7


def test_early_category_prediction(spark, any_dir, tables_dir):
    stored = plain.to_lines(read_rows(any_dir, "order_details"))
    labels = plain.categories(plain.compute_bucket_totals(stored))
    lines_by_user = group_lines_by(any_dir, "user_id")
    result = collect_rows(predictions.early_category_prediction(spark, any_dir))
    expected = [
        (user, labels[user], get_train_test_split(lines))
        for user, lines in lines_by_user.items()
    ]
    assert_same_rows((row[:3] for row in result), expected)
    train_label_counts = Counter(row[1] for row in result if row[2] == "train")
    assert {row[3] for row in result} <= train_label_counts.keys()
    if any_dir == tables_dir:
        held_out = [row for row in result if row[2] == "test"]
        baseline_accuracy = np.mean(
            [row[1] == train_label_counts.most_common(1)[0][0] for row in held_out]
        )
        assert (
            np.mean([row[1] == row[3] for row in held_out]) >= baseline_accuracy + 0.05
        )


def test_single_training_class_is_always_predicted(spark):
    lines = make_lines_df(spark, {}, {"product": "Pear", "department": None})
    predicted = collect_rows(
        predict_departments(lines), "predicted_department", "confidence"
    )
    assert predicted == [("produce", 1.0)] * 2
    assert collect_rows(predict_churn(lines)) == [("1", 0.0)]


def test_out_of_vocabulary_name_gets_majority_department_and_its_prior(spark):
    other_products = [{"product": "Pear"}, {"product": "Tea", "department": "drinks"}]
    lines = make_lines_df(
        spark, {}, *other_products, {"product": "???", "department": None}
    )
    unlabelled = predict_departments(lines).filter("role = 'unlabelled'")
    assert_same_rows(
        unlabelled.select("predicted_department", "confidence"), [("produce", 2 / 3)]
    )


def test_predictions_are_null_or_neutral_without_training_data(spark):
    lines = make_lines_df(
        spark, {"prod_order_details_key": 5, "days_since_prior_order": None}
    )
    assert collect_rows(predict_departments(lines)) == [
        ("APPLE", "produce", "test", None, None)
    ]
    assert collect_rows(predict_categories(lines)) == [
        ("1", "A complete mystery", "test", None)
    ]
    assert collect_rows(predict_churn(lines)) == [("1", 0.5)]


def test_equal_profiles_share_a_cluster(spark):
    user_quantities = [
        ("a", "0.1", "0.2"),
        ("b", "1", "2"),
        ("c", "0.7", "1.4"),
        ("d", "5", "1"),
    ]
    overrides = [
        {"user_id": user, "department": department, "quantity": quantity}
        for user, *quantities in user_quantities
        for department, quantity in zip(("pets", "bakery"), quantities)
    ]
    clusters = dict(
        collect_rows(
            cluster_shoppers(make_lines_df(spark, *overrides)), "user_id", "cluster"
        )
    )
    assert clusters["a"] == clusters["b"] == clusters["c"] != clusters["d"]


def test_centroid_distances_are_exact_with_hundreds_of_departments(spark):
    quantities = np.random.default_rng(0).integers(-60, 9, size=(40, 300)).clip(0)
    overrides = [
        {
            "user_id": f"{user:02}",
            "department": str(department),
            "quantity": int(quantity),
        }
        for (user, department), quantity in np.ndenumerate(quantities)
        if quantity
    ]
    result = sorted(collect_rows(cluster_shoppers(make_lines_df(spark, *overrides))))
    profiles = quantities / quantities.sum(axis=1, keepdims=True)
    clusters = np.array([row[2] for row in result])
    centroids = [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    expected = np.linalg.norm(profiles - centroids, axis=1)
    assert [row[3] for row in result] == pytest.approx(expected, abs=1e-9)


def test_department_classifier_supports_over_a_thousand_classes(spark):
    words = [
        "".join(chr(97 + int(digit)) for digit in f"{number:04}")
        for number in range(1100)
    ]
    overrides = [
        {"product": f"{word} {size}", "department": word}
        for word in words
        for size in "12"
    ]
    result = predict_departments(make_lines_df(spark, *overrides))
    assert result.filter("predicted_department = known_department").count() == len(
        overrides
    )


def test_next_order_prediction(spark, any_dir, tables_dir):
    def read_non_null_lines(table):
        columns = ("user_id", "order_id", "product")
        rows = sorted(
            read_rows(any_dir, table), key=lambda row: next(iter(row.values()))
        )
        lines = (tuple(row[name] for name in columns) for row in rows)
        return [(*line[:2], line[2].upper()) for line in lines if None not in line]

    stored = set(read_non_null_lines("order_details"))
    staged = read_non_null_lines("staging_order_details")
    stored_orders = {line[1] for line in stored}
    staged_purchases = set(staged)
    next_orders = {
        user: order for user, order, _ in reversed(staged) if order not in stored_orders
    }
    expected = [
        (
            user,
            name,
            n,
            (
                (user, next_orders[user], name) in staged_purchases
                if user in next_orders
                else None
            ),
        )
        for (user, name), n in Counter(line[::2] for line in stored).items()
    ]
    result = collect_rows(predictions.next_order_prediction(spark, any_dir))
    assert_same_rows(((*row[:3], row[4]) for row in result), expected)
    assert all(0 <= row[3] <= 1 for row in result)
    if any_dir == tables_dir:
        probabilities, labels = np.array(
            [row[3:] for row in result if row[4] is not None]
        ).T
        negative_scores = np.sort(probabilities[labels == 0])
        positive_scores = probabilities[labels == 1]
        assert (
            np.searchsorted(negative_scores, positive_scores).mean()
            / len(negative_scores)
            >= 0.8
        )
        assert np.mean((probabilities - labels) ** 2) <= 0.9 * labels.var()


def test_backtest_counts_recommendations_purchased_in_latest_load(spark):
    train_lines = [
        {"user_id": "a", "product": "Tea"},
        {"user_id": "b", "product": "Jam"},
    ]
    holdout_lines = [
        {"user_id": user, "product": "Jam", "load_id": 2} for user in "abc"
    ]
    assert backtest(make_lines_df(spark, *train_lines, *holdout_lines), n_tastes=2) == 1


def test_recommends_remaining_products_when_user_bought_almost_all(spark):
    all_products = [f"P{number}" for number in range(300)]
    unpurchased = {"P0", "P150", "P99"}
    overrides = [
        *({"user_id": "all", "product": name} for name in all_products),
        *(
            {"user_id": "most", "product": name}
            for name in all_products
            if name not in unpurchased
        ),
    ]
    recs = collect_rows(
        recommend_products(make_lines_df(spark, *overrides)), "user_id", "product_upper"
    )
    assert_same_rows(recs, [("most", name) for name in unpurchased])


def test_substitutes_are_ranked_by_cooccurrence_similarity(spark, either_join):
    """Each meal has its own sides and two sauces; the sauces never appear in the same order."""
    rng = random.Random(0)
    overrides, catalog_names = [], set()
    for order in range(900):
        meal, load_id = order % 6, order // 225 + 1
        old_sauce_available = meal < 3 or load_id <= 2
        sauce = f"{rng.choice(['old', 'new']) if old_sauce_available else 'new'} sauce {meal}"
        sides = [f"side {meal}-{number}" for number in rng.sample(range(5), 3)]
        for name in (sauce, *sides, f"side {rng.randrange(6)}-0"):
            aisle = "sauces" if name == sauce else "sides"
            overrides.append(
                {
                    "order_id": str(order),
                    "product": name,
                    "aisle": aisle,
                    "load_id": load_id,
                }
            )
            if not (name.startswith("old") and meal < 3):
                catalog_names.add(name)
    # A single early sale is not enough evidence to classify a product as retired.
    overrides.append(
        {"order_id": "0", "product": "rare sauce", "aisle": "sauces", "load_id": 1}
    )
    catalog_names.add("rare sauce")
    catalog = make_table_df(
        spark, "product_details", [(0, name, None, None) for name in catalog_names]
    )

    substitutes = find_substitutes(make_lines_df(spark, *overrides), catalog)
    expected = [
        (f"OLD SAUCE {meal}", "unknown" if meal < 3 else "retired", f"NEW SAUCE {meal}")
        for meal in range(6)
    ]
    top_ranked = substitutes.filter("place = 1").select(
        "product_upper", "status", "substitute"
    )
    assert_same_rows(top_ranked, expected)

    names = sorted({line["product"].upper() for line in overrides})
    baskets = np.zeros((900, len(names)))
    for line in overrides:
        baskets[int(line["order_id"]), names.index(line["product"].upper())] = 1
    pair_counts = baskets.T @ baskets * (1 - np.eye(len(names)))
    vectors = (
        np.log1p(pair_counts)
        - np.log1p(np.outer(pair_counts.sum(0), pair_counts.sum(0)) / pair_counts.sum())
    ).clip(0)
    unit_vectors = dict(
        zip(names, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    for row in substitutes.collect():
        cosine = unit_vectors[row.product_upper] @ unit_vectors[row.substitute]
        assert row.similarity == pytest.approx(cosine, abs=1e-9)


def test_product_substitutes(spark, any_dir, tables_dir):
    names = (row["product_name"] for row in read_rows(any_dir, "product_details"))
    catalog_names = {name.upper() for name in names if name is not None}
    result = predictions.product_substitutes(spark, any_dir).collect()
    for product, rows in plain.group_by(result, lambda row: row.product_upper).items():
        rows.sort(key=lambda row: (-row.similarity, row.substitute))
        assert [row.place for row in rows] == [1, 2, 3][: len(rows)]
        assert len({row.substitute for row in rows} & catalog_names - {product}) == len(
            rows
        )
        assert {row.status for row in rows} == {
            "retired" if product in catalog_names else "unknown"
        }
    if any_dir == tables_dir:
        unknown = group_lines_by(any_dir, "product", str.upper).keys() - catalog_names
        assert len(unknown & {row.product_upper for row in result}) >= 0.9 * len(
            unknown
        )
