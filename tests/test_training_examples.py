import logging
import math
from unittest.mock import Mock

from gaugeflow.jobs import training
from gaugeflow.ml import examples
from gaugeflow.schemas import FEATURE_COLUMNS
from tests.support import make_df


def test_usable_rows_are_found_without_building_their_feature_arrays(
    spark, tmp_path, capsys
):
    values = [1.0, -0.0, 1e308, None, math.nan, math.inf, -math.inf]
    rows = [
        {"row_id": n, "label": n % 2, "a": 2.0, "b.c": value}
        for n, value in enumerate(values)
    ]
    rows += [
        {"row_id": 10 + n, "label": label, "a": 2.0, "b.c": 2.0}
        for n, label in enumerate([None, -1, 2])
    ]
    make_df(
        spark, rows, "row_id bigint, label int, a double, `b.c` double"
    ).write.parquet(str(tmp_path / "table"))
    ids = examples.from_table(
        spark.read.parquet(str(tmp_path / "table")), ["a", "b.c"]
    ).select("row_id")
    assert sorted(row.row_id for row in ids.collect()) == [0, 1, 2]
    ids.explain("formatted")
    assert "array(" not in capsys.readouterr().out


def test_the_split_reads_its_examples_once_and_leaves_nothing_cached(spark):
    n_reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_reads.add(len(batch))
            yield batch

    rows = spark.range(100, numPartitions=2).selectExpr(
        "id AS row_id", "int(id % 2) AS label"
    )
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    split = examples.stratified_split(rows.mapInArrow(counted, rows.schema))
    assert n_reads.value == 100
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    assert examples.select_split(split, "test").count() == 20


def test_unusable_rows_are_reported_without_reading_the_features_again(
    spark, monkeypatch, caplog, tmp_path
):
    n_reads = spark.sparkContext.accumulator(0)
    from_table = examples.from_table

    def counted(batches):
        for batch in batches:
            n_reads.add(len(batch))
            yield batch

    def watched(table):
        usable = from_table(table)
        return usable.mapInArrow(counted, usable.schema)

    monkeypatch.setattr(examples, "from_table", watched)
    monkeypatch.setattr(training, "grow", Mock())
    features = (f"1D AS {name}" for name in FEATURE_COLUMNS)
    table = spark.range(90, numPartitions=2).selectExpr(
        "id AS row_id", "int(id % 3) AS label", *features
    )
    with caplog.at_level(logging.INFO, training.__name__):
        training.train_from_table(table, str(tmp_path))
    assert "30 training rows are left out as unusable" in caplog.messages
    assert n_reads.value == 60
