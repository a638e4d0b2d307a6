"""Test that approximate aggregations stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeflow.jobs import classify, limits, monitoring, scans
from gaugeflow.operators import inventory, profiling, reports
from tests.support import at, make_df, collect_records, read_records


def assert_quantiles(values, estimates, rank_error, slack=0.0):
    values, n = sorted(values), len(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert values[0] - slack <= estimate <= values[-1] + slack
        assert bisect_left(values, estimate - slack) <= (quantile + rank_error) * n + 1
        assert bisect_right(values, estimate + slack) >= (quantile - rank_error) * n - 1


def test_reading_quantiles(spark, data_dir):
    readings = defaultdict(list)
    for point in read_records(data_dir, "point_data"):
        if point["temperature"] is not None and math.isfinite(point["temperature"]):
            readings[point["topic"]].append(point["temperature"])
    results = collect_records(limits.approx_reading_quantiles(spark, data_dir))
    assert {row["topic"]: row["n_readings"] for row in results} == {
        topic: len(values) for topic, values in readings.items()
    }
    for row in results:
        assert_quantiles(
            readings[row["topic"]],
            {0.05: row["p05"], 0.5: row["p50"], 0.95: row["p95"]},
            0.005,
        )


def test_quantiles_stay_within_error_bounds_after_merging_many_sketches(spark):
    n = 400_000
    points = spark.range(n, numPartitions=200).selectExpr(
        "'t' AS topic", f"double(id * 7919 % {n}) AS temperature"
    )
    [row] = collect_records(reports.estimate_reading_quantiles(points))
    assert_quantiles(
        range(n), {0.05: row["p05"], 0.5: row["p50"], 0.95: row["p95"]}, 0.005
    )


def test_sensor_lag(spark, data_dir):
    lags = defaultdict(list)
    for point in read_records(data_dir, "point_data"):
        if 0 < (point["ts"] or 0) < math.inf:
            lags[point["host"]].append(
                (point["point_time"].timestamp() - point["ts"]) * 1000
            )
    results = collect_records(monitoring.approx_sensor_lag(spark, data_dir))
    assert {row["host"]: row["n_points"] for row in results} == {
        host: len(values) for host, values in lags.items()
    }
    for row in results:
        estimates = {0.5: row["p50_ms"], 0.95: row["p95_ms"], 0.99: row["p99_ms"]}
        assert_quantiles(lags[row["host"]], estimates, 0.002, slack=0.001)


def test_series_cardinality(spark, data_dir):
    tag_sets_by_measurement = defaultdict(list)
    for point in read_records(data_dir, "point_writes"):
        tags = frozenset(
            entry for entry in (point["tags"] or {}).items() if entry[1] is not None
        )
        tag_sets_by_measurement[point["db"] or "bus", point["measurement"]].append(tags)
    results = {
        (row["db"], row["measurement"]): row
        for row in collect_records(scans.approx_series_cardinality(spark, data_dir))
    }
    assert results.keys() == tag_sets_by_measurement.keys()
    for key, tag_sets in tag_sets_by_measurement.items():
        assert results[key]["n_points"] == len(tag_sets)
        assert results[key]["approx_tag_sets"] == pytest.approx(
            len(set(tag_sets)), rel=0.05
        )


def test_high_cardinality_estimate_ignores_duplicates(spark):
    points = spark.range(150_000).selectExpr(
        "'d' AS db", "'m' AS measurement", "map('lot', string(id)) AS tags"
    )
    [baseline] = collect_records(inventory.estimate_tag_set_cardinality(points))
    [with_duplicates] = collect_records(
        inventory.estimate_tag_set_cardinality(points.union(points).repartition(3))
    )
    assert (
        baseline["approx_tag_sets"]
        == with_duplicates["approx_tag_sets"]
        == pytest.approx(150_000, rel=0.05)
    )


def test_latency_report_with_known_timestamps(spark):
    rows = [
        {
            "host": "a",
            "point_time": at(0),
            "ts_udf_entry": 10 * n,
            "ts_udf_exit": 11 * n,
        }
        for n in range(101)
    ]
    rows += [
        {"host": None, "point_time": at(0.999), "ts_udf_entry": 0, "ts_udf_exit": 1_999}
    ]
    timings_df = make_df(
        spark,
        rows,
        "host string, point_time timestamp, ts_udf_entry long, ts_udf_exit long",
    )
    report = profiling.build_latency_report(timings_df, task=col("host"))
    [host_a], [total] = collect_records(report.filter("host = 'a'")), collect_records(
        report.filter("is_total")
    )
    assert (
        host_a["p50_ms"],
        host_a["p95_ms"],
        host_a["p99_ms"],
        host_a["max_ms"],
        host_a["mean_ms"],
    ) == (50, 95, 99, 100, 50)
    assert (total["n_points"], total["points_per_second"]) == (102, 51)
    # Processing one second of data took 1,101 ms in one task and 2,000 ms in the other; idle cores do not count.
    assert total["cores_needed"] == pytest.approx(3.101)
    assert report.count() == 3


def test_latency_report_counts_every_input_point(spark, awkward_dir):
    point_counts = (
        classify.profiling_latency_report(spark, awkward_dir)
        .groupBy("is_total")
        .agg(F.sum("n_points"))
        .collect()
    )
    assert dict(point_counts) == dict.fromkeys(
        [True, False], len(read_records(awkward_dir, "point_data"))
    )
