import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.functions.limits import Band
from gaugeflow.operators.classifiers import filter_above_threshold, filter_outside_band
from gaugeflow.operators.layouts import to_mixed
from gaugeflow.plans import shipped
from gaugeflow.sources.tables import read_table
from tests.support import (
    make_df,
    get_executed_plan,
    reading,
    collect_records,
    collect_seqs,
)

EDGE_VALUES = [19.999, 20.0, 25.0, 25.001, None, math.nan, math.inf, -math.inf]

# (temperature, humidity) readings from a simulated sensor, in the order they were sent.
DEMO_READINGS = [
    (26.655493463976832, 28.57107003902059),
    (22.619720484770554, 16.731963502272897),
    (17.571037421047784, 23.928420142806388),
    (13.926727845681501, 14.61523554472623),
    (29.535498572099197, 17.40839676245851),
    (22.014647866484523, 23.24245661794304),
    (16.77923134191675, 18.01282784469746),
    (11.96364985814431, 24.91437844150262),
    (27.031131147255834, 29.017961635659024),
    (25.758773258956786, 23.50196006313319),
    (25.88015317051446, 12.785272290966788),
    (18.16039229846337, 27.393076181834594),
    (27.32044250166733, 12.040910740537647),
    (24.03411329966985, 17.1642901921084),
]


@pytest.fixture(params=["wide", "mixed"])
def edge_points(request, spark):
    points = make_df(
        spark, [reading(seq, value) for seq, value in enumerate(EDGE_VALUES)]
    )
    return points if request.param == "wide" else to_mixed(points)


def test_band_filter_drops_boundary_values_and_nan_but_keeps_null(edge_points):
    assert collect_seqs(filter_outside_band(edge_points)) == [0, 3, 4, 6, 7]


def test_threshold_filter_drops_boundary_value_nan_and_null(edge_points):
    assert collect_seqs(filter_above_threshold(edge_points, "temperature")) == [3, 6]


def test_fill_missing_replaces_null_with_zero_in_both_layouts(spark):
    points = make_df(spark, [reading(1, None)])
    assert collect_records(filter_outside_band(points))[0]["temperature"] is None
    assert (
        collect_records(filter_outside_band(points, fill_missing=True))[0][
            "temperature"
        ]
        == 0.0
    )
    assert collect_records(filter_outside_band(to_mixed(points), fill_missing=True))[0][
        "fields_double"
    ] == {"temperature": 0.0}


@pytest.mark.parametrize("layout", [lambda points: points, to_mixed])
def test_integers_are_treated_as_missing_unless_strict_double_is_disabled(
    spark, layout
):
    rows = [{"seq": 1, "temperature": 22}, {"seq": 2, "temperature": 30}]
    points = layout(make_df(spark, rows, "seq long, temperature long"))
    assert collect_seqs(filter_outside_band(points)) == [1, 2]
    assert collect_seqs(filter_above_threshold(points, "temperature")) == []
    assert collect_seqs(filter_outside_band(points, strict_double=False)) == [2]
    assert collect_seqs(
        filter_above_threshold(points, "temperature", strict_double=False)
    ) == [2]


@settings(max_examples=25, deadline=None, database=None)
@given(
    values=st.lists(
        st.none() | st.floats() | st.integers(-3, 3).map(float), max_size=20
    ),
    limits=st.lists(st.integers(-3, 3), min_size=2, max_size=2).map(sorted),
)
def test_filters_match_python_comparisons_for_any_limits(spark, values, limits):
    low, high = limits
    points = make_df(spark, [reading(seq, value) for seq, value in enumerate(values)])
    filled_values = [0.0 if value is None else value for value in values]
    assert collect_seqs(filter_outside_band(points, Band(low, high))) == [
        seq for seq, x in enumerate(filled_values) if x < low or x > high
    ]
    assert collect_seqs(filter_above_threshold(points, "temperature", low)) == [
        seq for seq, x in enumerate(filled_values) if x > low
    ]


def test_band_rejects_reversed_limits():
    with pytest.raises(ValueError, match="must not exceed"):
        Band(25, 20)


def test_chained_task_filters_on_both_fields_and_separate_tasks_filter_independently(
    spark,
):
    points = make_df(
        spark, [reading(seq, t, humidity=h) for seq, (t, h) in enumerate(DEMO_READINGS)]
    )
    assert collect_seqs(
        shipped.TEMPERATURE_AND_HUMIDITY_TASK.chain().apply(points)
    ) == [0, 8]
    assert collect_seqs(shipped.TEMPERATURE_TASK.chain().apply(points)) == [
        0,
        4,
        8,
        9,
        10,
        12,
    ]
    assert collect_seqs(shipped.HUMIDITY_TASK.chain().apply(points)) == [0, 8, 11]
    assert set(range(14)) - set(collect_seqs(shipped.BAND.chain().apply(points))) == {
        1,
        5,
        13,
    }


def test_classifiers_push_down_to_parquet_scan_as_single_filter(spark, sample_dir):
    points = read_table(spark, sample_dir, "point_data")
    assert (
        "PushedFilters: [Or(Or(IsNull(temperature),LessThan(temperature,20.0))"
        in get_executed_plan(filter_outside_band(points))
    )
    chained_plan = get_executed_plan(
        shipped.TEMPERATURE_AND_HUMIDITY_TASK.chain().apply(points).select("seq")
    )
    assert chained_plan.count(" Filter ") == 1
    assert (
        "ReadSchema: struct<seq:bigint,temperature:double,humidity:double>"
        in chained_plan
    )
