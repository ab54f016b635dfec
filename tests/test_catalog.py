"""Tests that stored layers can be queried by catalog name from another session, even after a failed overwrite."""

import pytest
from pyspark.errors import SparkRuntimeException
from stockcast.sources.tables import Table
from tests.support import assert_same_rows

LAYERS = {
    "silver": [
        "daily_history",
        "product_stats",
        "weekday_forecast",
        "forecast_accuracy",
        "balance_snapshot",
    ],
    "gold": ["oos_kpis"],
}


def read_in_new_session(spark, table_name):
    return spark.newSession().sql(f"SELECT * FROM {table_name}")


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_catalog_name_resolves_to_last_successful_overwrite(
    spark, tmp_path, partition_by
):
    table = Table(
        spark, f"{tmp_path}/it's here", partition_by, catalog_name="trial.numbers"
    )
    for expr in ("1 AS a", "2 AS a", "'three' AS b"):
        expected_df = spark.range(2).selectExpr(expr, "id")
        table.overwrite(expected_df)
        with pytest.raises(SparkRuntimeException):
            table.overwrite(expected_df.filter("assert_true(id = 0) IS NULL"))
        actual_df = read_in_new_session(spark, "trial.numbers")
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_overwrite_rejects_name_collision_with_unrelated_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.theirs")
    with pytest.raises(FileExistsError):
        Table(spark, f"{tmp_path}/t", catalog_name="default.theirs").overwrite(
            spark.range(1)
        )
    assert spark.table("default.theirs").count() == 3
