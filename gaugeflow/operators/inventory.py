"""Inventory of mixed-layout points: measurements, their fields and their tag sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    inline,
    lit,
    map_entries,
    map_keys,
    row_number,
    size,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_json,
    transform,
)

from gaugeflow.functions.fields import FIELD_MAPS, drop_null_entries
from gaugeflow.operators.frames import deduplicate

# A theta sketch of 2^14 hashes is exact up to that many tag sets, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def measurements(points: DataFrame) -> DataFrame:
    """List the distinct measurements in each database, numbered in code point order."""
    window = Window.partitionBy("db").orderBy("measurement")
    return (
        points.select("db", "measurement")
        .distinct()
        .withColumn("list_position", row_number().over(window))
    )


def list_field_types(points: DataFrame) -> DataFrame:
    """List each measurement's fields by type. `mixed_types` flags fields that were sent with more than one type."""

    def build_field_structs(map_name: str) -> Column:
        field_type = lit(map_name.removeprefix("fields_")).alias("field_type")
        return transform(
            map_name, lambda name: struct(name.alias("field_name"), field_type)
        )

    field_name_arrays = [
        map_keys(drop_null_entries(map_name)).alias(map_name)
        for map_name in FIELD_MAPS.values()
    ]
    return (
        deduplicate(
            points.select("seq", "point_time", "db", "measurement", *field_name_arrays)
        )
        .select(
            "point_time",
            "db",
            "measurement",
            inline(concat(*map(build_field_structs, FIELD_MAPS.values()))),
        )
        .groupBy("db", "measurement", "field_name", "field_type")
        .agg(count("*").alias("n_points"), *build_time_range_aggs())
        .withColumn(
            "mixed_types",
            count("*").over(Window.partitionBy("db", "measurement", "field_name")) > 1,
        )
    )


def estimate_tag_set_cardinality(points: DataFrame) -> DataFrame:
    """Estimate the distinct tag set count per measurement. Duplicates and row order do not affect the estimate."""
    tag_set = to_json(sort_array(map_entries(drop_null_entries("tags"))))
    estimate = theta_sketch_estimate(theta_sketch_agg(tag_set, _SKETCH_BITS))
    return points.groupBy("db", "measurement").agg(
        count("*").alias("n_points"), estimate.alias("approx_tag_sets")
    )


def contents(points: DataFrame) -> DataFrame:
    """Return point, tag and field counts and the time range per database, retention policy and measurement."""
    return points.groupBy("db", "rp", "measurement").agg(
        count("*").alias("n_points"),
        F.sum(size(drop_null_entries("tags"))).alias("n_tags"),
        F.sum(
            sum(size(drop_null_entries(map_name)) for map_name in FIELD_MAPS.values())
        ).alias("n_fields"),
        *build_time_range_aggs(),
    )


def build_time_range_aggs() -> list[Column]:
    """Return aggregate expressions for the earliest and latest `point_time`."""
    return [
        F.min("point_time").alias("first_time"),
        F.max("point_time").alias("last_time"),
    ]
