"""Splitting long series into slices distributes the work without changing results."""

import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeflow.operators import alerts, smoothing
from gaugeflow.operators.frames import (
    MAX_SETTINGS_ROWS,
    broadcast_if_small,
    collect_settings,
    join_groups_null_safe,
)
from gaugeflow.operators.medians import medians
from gaugeflow.operators.series import BY_TIME, SLICE, SeriesOrder, Slices
from gaugeflow.session import temporary_defaults
from tests.support import at, make_df, get_executed_plan, reading, collect_records


def make_skewed_points(spark, time="timestamp_seconds(id)", seq="id"):
    return spark.range(300_000).selectExpr(
        f"{seq} AS seq",
        f"{time} AS point_time",
        "'gw' AS host",
        "string(if(id % 3 = 0, 0, id % 1000 + 1)) AS topic",
    )


def max_slice_size(slices):
    return (
        slices.rows.groupBy("host", "topic", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("time", ["timestamp_seconds(id)", "timestamp_seconds(0)"])
def test_skewed_series_is_split_even_with_identical_timestamps(spark, time):
    assert max_slice_size(Slices.of(make_skewed_points(spark, time), BY_TIME)) < 25_000


def test_skewed_duplicates_are_aggregated_before_shuffle(spark):
    points_df = make_skewed_points(
        spark, "timestamp_seconds(0)", seq="if(id % 3 = 0, 0, id)"
    )
    assert max_slice_size(Slices.of(points_df, BY_TIME)) < 1_000


def test_unskewed_series_are_not_split(spark):
    assert (
        Slices.of(make_skewed_points(spark).filter("topic != '0'"), BY_TIME).is_cut
        is None
    )


@pytest.mark.parametrize("size", [1, 3, 40])
def test_moving_average_window_spans_any_number_of_slices(spark, tiny_limits, size):
    values = [float(n * n % 17) for n in range(300)]
    rows = [reading(seq, value) for seq, value in enumerate(values)]
    smoothed_df = smoothing.moving_average(
        make_df(spark, rows + rows[::7]), size=size, output="smooth"
    ).orderBy("seq")
    expected = [
        statistics.mean(values[max(0, end - size) : end]) for end in range(1, 301)
    ]
    assert [row["smooth"] for row in collect_records(smoothed_df)] == pytest.approx(
        expected
    )


def test_running_totals_accumulate_across_slices(spark, tiny_limits):
    df = spark.range(-200, 200).selectExpr("id", "id * id AS total")
    totals_df = (
        Slices.of(df, SeriesOrder((), ("id",)))
        .accumulate({"total": F.sum})
        .orderBy("id")
    )
    assert [row.total for row in totals_df.collect()] == list(
        accumulate(n * n for n in range(-200, 200))
    )


@pytest.mark.parametrize("recovers", [True, False])
def test_alert_episode_spanning_many_slices_is_not_split(spark, tiny_limits, recovers):
    rows = [
        reading(0, 22.0),
        *(reading(seq, 30.0 + seq) for seq in range(1, 301)),
        *[reading(301, 22.0)] * recovers,
    ]
    [episode] = collect_records(alerts.find_alert_episodes(make_df(spark, rows)))
    assert (episode["first_seq"], episode["n_points"], episode["max_temperature"]) == (
        1,
        300,
        330.0,
    )
    assert episode["recovered_at"] == (at(301) if recovers else None)


def test_medians_are_exact_for_even_and_odd_groups(spark, tiny_limits):
    groups = {
        "even": [n * 37 % 401 / 4 - 30 for n in range(400)],
        "odd": [1, 1, 7, 8, 8],
        None: [2, 2, 3, 3],
    }
    df = make_df(
        spark,
        [{"key": key, "x": x} for key in groups for x in groups[key]],
        "key string, x double",
    )
    actual = {
        row["key"]: (row["median"], row["size"])
        for row in collect_records(medians(df, ["key"], col("x")))
    }
    assert actual == {
        key: (statistics.median(values), len(values)) for key, values in groups.items()
    }


def test_null_safe_group_join_supports_aqe_skew_handling(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_defaults(spark, skew_join_conf):
        points_df = make_skewed_points(spark)
        joined_df = join_groups_null_safe(
            points_df, points_df.groupBy("topic").count(), ["topic"]
        )
        assert len(joined_df.toArrow()) == 300_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_settings_are_broadcast_or_collected_only_within_row_limit(spark):
    at_limit_df = spark.range(MAX_SETTINGS_ROWS)
    over_limit_df = spark.range(MAX_SETTINGS_ROWS + 1)
    assert broadcast_if_small(at_limit_df) is not at_limit_df
    assert broadcast_if_small(over_limit_df) is over_limit_df
    with pytest.raises(ValueError, match="at most"):
        collect_settings(over_limit_df)
