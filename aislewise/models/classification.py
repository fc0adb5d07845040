"""Helpers for fitting and applying classifiers with string labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    map_from_arrays,
    pmod,
    when,
)

from aislewise.schemas import DOUBLE, TEXT

# One in this many examples is held out for evaluation.
_HOLDOUT_MODULUS = 5


def assemble_features(columns: Sequence[Column]) -> Column:
    """Assemble numeric columns into a ``features`` vector, filling nulls with zero."""
    filled = (coalesce(column.cast(DOUBLE), lit(0.0)) for column in columns)
    return array_to_vector(array(*filled)).alias("features")


def assign_train_test_split(first_key: Column | str) -> Column:
    """Assign an example to train or test by its first line's key, which is stable as data grows."""
    return when(pmod(first_key, _HOLDOUT_MODULUS) == 0, "test").otherwise("train")


def fit_and_predict(
    classifier: ProbabilisticClassifier,
    training: DataFrame,
    label_col: str,
    examples: DataFrame,
) -> DataFrame:
    """Fit a classifier on the ``features`` and ``label_col`` of ``training``; score ``examples``.

    Adds the ``predicted`` label and ``chances``, a map from each training label to its probability.
    Both are null if the training set is empty. The set of possible labels is fixed by the caller's
    rules, not by the data.
    """
    classes = sorted(
        row[label_col] for row in training.select(label_col).distinct().collect()
    )
    if not classes:
        return examples.withColumns(
            {
                "predicted": lit(None).cast(TEXT),
                "chances": lit(None).cast("map<string,double>"),
            }
        )

    class_names = lit(classes)
    if len(classes) == 1:
        scored, probabilities = examples, lit([1.0])
    else:
        label_index = (array_position(class_names, col(label_col)) - 1).alias("label")
        scored = classifier.fit(training.select("features", label_index)).transform(
            examples
        )
        probabilities = vector_to_array(col("probability"))
    predictions = scored.select(*examples.columns, probabilities.alias("chances"))
    best_position = array_position("chances", array_max("chances")).cast("int")
    return predictions.withColumns(
        {
            "predicted": element_at(class_names, best_position),
            "chances": map_from_arrays(class_names, "chances"),
        }
    )
