from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gaugeflow.operators.calibration import SigmaClipping
from gaugeflow.operators.medians import medians
from gaugeflow.scratch import working_tables


@pytest.fixture
def new_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    return lambda: set(checkpoint_dir.iterdir()) - existing_paths


def test_working_tables_are_deleted_on_context_exit_even_after_error(
    spark, new_folders
):
    with pytest.raises(KeyError), working_tables(spark) as materialize:
        assert materialize(spark.range(5)).count() == 5
        assert len(new_folders()) == 1
        raise KeyError
    assert not new_folders()


def test_medians_clean_up_intermediate_tables(spark, new_folders):
    medians_df = medians(
        spark.range(101).withColumn("key", col("id") % 2),
        ["key"],
        col("id").cast("double"),
    )
    assert sorted(medians_df.select("key", "size", "median").collect()) == [
        (0, 51, 50),
        (1, 50, 50),
    ]
    assert len(new_folders()) == 1


def test_calibration_cleans_up_materialized_readings(spark, new_folders):
    temperature_expr = "double(if(id = 0, 900, 21 + id % 2)) AS temperature"
    [band] = (
        SigmaClipping()
        .bands(
            spark.range(41).selectExpr(
                "id AS seq", "'a' host", "'b' topic", temperature_expr
            )
        )
        .collect()
    )
    assert (
        band.n_kept,
        band.n_rounds,
        band.low_limit,
        band.high_limit,
    ) == pytest.approx((40, 1, 20, 23))
    assert len(new_folders()) == 1
