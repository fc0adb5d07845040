"""Read and parse JSON responses from the catalog service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    get_json_object,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode_outer,
    transform,
    when,
)

from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_row_numbers
from aislewise.schemas import PRODUCT_COLUMNS, TEXT
from aislewise.sources.file_folders import scan_folder
from aislewise.storage.scratch import materialize

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SCHEMA = "document struct<results: array<string>>, complete boolean"
_RESULT_SCHEMA = "items array<map<string, string>>"


def read_response_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON documents as one response per file, numbered in ``file_name`` order.

    The contents are materialized, so each file is read once even if the result is reused.
    """
    documents = materialize(scan_folder(spark, folder).drop("length", "path"))
    response_ids = with_row_numbers(
        documents.select("file_name"), "response_id", 1, ["file_name"]
    )
    return join_lookup(documents, response_ids, ["file_name"]).select(
        "response_id",
        col("landed_at").alias("fetched_at"),
        col("content").cast(TEXT).alias("body"),
        "file_name",
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Flatten ``results[0].items`` of each ``body`` into raw items with their ``item_pos``.

    Item keys are matched case-insensitively and values are left unchanged. A response that is
    malformed JSON or lacks the array produces one row with a ``reason`` and its ``body``; both are
    null on item rows. All other columns of ``responses`` are passed through to each row.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    is_unreadable = col("items").isNull()
    # Outer generators keep Spark from adding filters that would parse each body a second time.
    exploded = (
        responses.select(
            "*", explode_outer(array(_parse_items(col("body")))).alias("items")
        )
        .select(
            *passthrough_cols,
            "items",
            when(is_unreadable, "unreadable_response").alias("reason"),
            when(is_unreadable, col("body")).alias("body"),
        )
        .select(
            *passthrough_cols,
            "reason",
            "body",
            posexplode_outer("items").alias("item_pos", "item"),
        )
        .filter(col("item").isNotNull() | col("reason").isNotNull())
    )
    with_keys = exploded.withColumn(
        "keys", transform(map_keys("item"), lambda key: lower(key))
    )
    fields = [
        get(map_values("item"), array_position("keys", name).cast("int") - 1).alias(
            name
        )
        for name in PRODUCT_COLUMNS
    ]
    return with_keys.select(*passthrough_cols, "item_pos", *fields, "reason", "body")


def _parse_items(body: Column) -> Column:
    """Parse the first result's items, ignoring later results. Return null if missing or malformed.

    Spark's parser stops after the first JSON value and may return partial results for malformed
    input. The marker appended here is only reached if the body is exactly one complete value, or
    one followed by extra keys. Extra keys are invalid inside an array, so the items are also looked
    up in an array-wrapped copy of the body to rule that case out.
    """
    wrapped = concat(lit('{"document":'), body, lit(',"complete":true}'))
    envelope = array(from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON))
    first_result = transform(
        envelope, lambda parsed: when(parsed.complete, get(parsed.document.results, 0))
    )[0]
    items_json = get_json_object(
        concat(lit("["), body, lit("]")), "$[0].results[0].items"
    )
    items = from_json(first_result, _RESULT_SCHEMA, _STRICT_JSON)["items"]
    return when(items_json.isNotNull(), items)
