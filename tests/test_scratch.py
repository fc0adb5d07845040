"""Tests for materializing intermediate results in scratch space."""

from pyspark.sql.readwriter import DataFrameWriter

from aislewise.storage.scratch import materialize
from tests.support import assert_same_rows


def test_partitioned_materialize_skips_sort(spark, tmp_path, monkeypatch):
    df = spark.range(100).selectExpr("id", "id % 2 = 0 AS even")
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *paths, **options):
        explain_sql = (
            "EXPLAIN INSERT INTO by_parity SELECT id, id % 2 = 0 FROM range(100)"
        )
        plans.append(spark.sql(explain_sql).first().plan)
        original_parquet(writer, *paths, **options)

    df.write.saveAsTable("by_parity", partitionBy="even", path=str(tmp_path / "table"))
    try:
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
        materialized_df = materialize(df, partition_by="even")
        df.write.parquet(str(tmp_path / "later"), partitionBy="even")
    finally:
        spark.sql("DROP TABLE by_parity")
    assert ["Sort [" in plan for plan in plans] == [False, True]
    assert_same_rows(materialized_df, [(i, i % 2 == 0) for i in range(100)])
