"""Roll back a load from the warehouse, even if later loads have run since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from aislewise.operators.categories import bucket_sums, compute_cumulative_shares
from aislewise.operators.joins import join_lookup
from aislewise.plans.facts import next_load_id
from aislewise.plans.ledger import LoadLedger
from aislewise.plans.users import refresh_user_segments
from aislewise.rules import DEFAULT_RULES, Rules
from aislewise.session import run_concurrently
from aislewise.storage.scratch import materialize, scratch_scope
from aislewise.storage.tables import ORDER_DETAILS, STAGING_USER_CATEGORY, USER_CATEGORY
from aislewise.storage.warehouse import Table, Warehouse, WriteId


def rollback_load(
    spark: SparkSession,
    warehouse_location: str,
    load_id: int,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Delete a load's order lines and bucket history, and recompute user categories and segments.

    Only data files that contain the load are rewritten, and all other rows keep their keys. A retry
    resumes after a failure, and the call is a no-op if the load is already rolled back or the id is
    not used yet. If bucket rows were imported without a load id, run :func:`rebuild_user_tables`
    first.
    """
    warehouse = Warehouse(spark, warehouse_location)
    LoadLedger(warehouse).require_all_completed()
    if load_id >= next_load_id(warehouse):
        return
    write_id = WriteId(f"withdrawal of load {load_id}", 1)
    is_target_load = col("load_id").eqNullSafe(load_id)

    def delete_load_rows(table: Table) -> None:
        table.rewrite(
            lambda df: df.filter(is_target_load),
            lambda df: df.filter(~is_target_load),
            write_id,
        )

    @scratch_scope()
    def rollback_categories() -> None:
        # Update the labels first, while the history still identifies the users in this load.
        history_table = warehouse[STAGING_USER_CATEGORY]
        labels_table = warehouse[USER_CATEGORY]
        history = history_table.read(trail=True)
        affected_users = materialize(
            history.filter(is_target_load).select("user_id").distinct()
        )
        labels_table.replace(
            _recompute_user_labels(
                labels_table.read(),
                affected_users,
                history.filter(~is_target_load),
                rules,
            ),
            write_id,
        )
        delete_load_rows(history_table)

    def rollback_facts_and_segments() -> None:
        delete_load_rows(warehouse[ORDER_DETAILS])
        refresh_user_segments(warehouse, write_id, rules)

    run_concurrently(spark, rollback_categories, rollback_facts_and_segments)


def rebuild_user_tables(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Rebuild the bucket history, user categories and user segments from the fact table."""

    def rebuild_categories() -> None:
        history_table = warehouse[STAGING_USER_CATEGORY]
        grouped = warehouse[ORDER_DETAILS].read().groupBy("load_id", "user_id")
        history_table.replace(
            grouped.agg(*bucket_sums(rules.categories), expr("NULL user_category"))
        )
        warehouse[USER_CATEGORY].replace(
            compute_cumulative_shares(history_table.read(), rules.categories)
        )

    run_concurrently(
        warehouse.spark,
        rebuild_categories,
        lambda: refresh_user_segments(warehouse, None, rules),
    )


def _recompute_user_labels(
    labels: DataFrame, users: DataFrame, history: DataFrame, rules: Rules
) -> DataFrame:
    """Return ``labels`` with ``users`` relabelled from ``history``, or dropped if absent from it."""

    def join_on_user(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, lookup, ["user_id"], how, nulls_match=True)

    shares = compute_cumulative_shares(
        join_on_user(history, users, "left_semi"), rules.categories
    )
    updated_labels = join_on_user(
        labels.drop("user_category"), shares["user_id", "user_category"], "inner"
    )
    return join_on_user(labels, users, "left_anti").unionByName(updated_labels)
