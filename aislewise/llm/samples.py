"""Size-bounded sampling of classifier training data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from aislewise.llm.batches import to_list_array, unpack_list_array, make_text_udf
from aislewise.llm.documents import select_id_and_text
from aislewise.llm.features import SparseBinaryMatrix, WordFeatureHasher
from aislewise.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class TrainingSampler:
    """Samples up to ``max_rows`` whole documents with at most ``max_features`` features in total.

    Documents are ordered by a seeded hash, so the sample does not depend on how the table is
    partitioned. Each feature takes four bytes on the driver, where the model is fitted.
    """

    max_rows: int = 12_000
    max_features: int = 16_000_000
    seed: int = 0

    def draw(self, docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``text`` and the ``labels`` columns for a sample of labelled ids."""
        ids = docs.select("doc_id").dropna()
        candidates = (
            ids if labels is None else labels.distinct().join(ids.distinct(), "doc_id")
        )
        sort_key = xxhash64("doc_id", lit(self.seed))
        sampled = (
            candidates.distinct()
            .orderBy(sort_key, *candidates.columns)
            .limit(self.max_rows)
        )
        return select_id_and_text(docs).join(broadcast(sampled), "doc_id")

    def collect(
        self, sampled_docs: DataFrame, hasher: WordFeatureHasher
    ) -> tuple[SparseBinaryMatrix, pa.Table]:
        """Collect the feature matrix and the non-text columns of the sampled documents.

        Duplicate rows are dropped.
        """

        def hash_features(texts: list[str]) -> pa.Array:
            features = hasher(texts)
            return to_list_array(features.columns, features.offsets)

        examples = sampled_docs.withColumns(
            {
                "place": xxhash64(*sampled_docs.columns, lit(self.seed)),
                "buckets": make_text_udf(hash_features, "array<int>")(col("text")),
            }
        )
        with scratch_scope():
            examples = materialize(examples.drop("text").dropDuplicates(["place"]))
            sizes = examples.select("place", size("buckets").alias("size"))
            candidates = sizes.orderBy("place").limit(self.max_rows).toArrow()
            within_budget = candidates.filter(
                np.cumsum(candidates["size"].to_numpy()) <= self.max_features
            )
            cutoff_hash = (
                within_budget["place"][-1].as_py() if len(within_budget) else None
            )
            table = (
                examples.filter(col("place") <= cutoff_hash).toArrow().sort_by("place")
            )
        return SparseBinaryMatrix(*unpack_list_array(table["buckets"])), table.drop(
            ["place", "buckets"]
        )
