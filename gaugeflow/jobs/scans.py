"""Jobs that scan mixed points and inspect their measurements, fields and tags."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeflow.functions.fields import quote_identifier
from gaugeflow.jobs.ingest import start_point_store
from gaugeflow.operators import classifiers, inventory
from gaugeflow.operators.layouts import unpivot_fields, to_wide
from gaugeflow.plans.config import Config
from gaugeflow.plans.launch import start_tasks
from gaugeflow.plans.shipped import (
    BUS_POINTS,
    HUMIDITY_TASK,
    SENSOR_POINTS,
    TEMPERATURE_TASK,
)
from gaugeflow.schemas import DEFAULT_DB, DEFAULT_RP, SENSOR_FIELDS, SERIES_KEYS
from gaugeflow.scratch import create_run_dirs
from gaugeflow.sources.inputs import MixedInput
from gaugeflow.sources.measurements import CELL_SCHEMA, Measurements, to_cells
from gaugeflow.sources.scan import Selection, with_default_names
from gaugeflow.sources.subscriptions import route_to_engines
from gaugeflow.sources.tables import read_table, table_source
from gaugeflow.streaming.run import StreamRun


def measurement_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor measurement from the mixed points as a wide table with a typed column per tag and field."""
    return to_wide(
        SENSOR_POINTS.scan(_read_mixed_points(spark, data_dir)),
        SERIES_KEYS,
        dict.fromkeys(SENSOR_FIELDS, "double"),
    )


def wildcard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all measurements in the bus database to one row per field, with a value column per data type."""
    points = BUS_POINTS.within([(DEFAULT_DB, DEFAULT_RP)]).scan(
        _read_mixed_points(spark, data_dir)
    )
    return unpivot_fields(
        points, "seq", "point_time", "measurement", col("tags")["host"].alias("host")
    )


def typed_field_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return band alerts for the mixed sensor points, each with its cause, such as a temperature type mismatch."""
    return classifiers.explain_band_alerts(
        SENSOR_POINTS.scan(_read_mixed_points(spark, data_dir))
    )


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route points to engines according to each engine's database include and exclude lists."""
    points = _read_mixed_points(spark, data_dir).select(
        "seq", "db", "rp", "measurement"
    )
    return route_to_engines(points, read_table(spark, data_dir, "subscription_rules"))


def list_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measurements in each database, numbered in name order."""
    return inventory.measurements(
        with_default_names(_read_mixed_points(spark, data_dir))
    )


def field_type_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each measurement's fields and types, flagging fields with conflicting types, which classifiers misread."""
    return inventory.list_field_types(
        with_default_names(_read_mixed_points(spark, data_dir))
    )


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurement's tag set cardinality, which determines the state size of per-series tasks."""
    return inventory.estimate_tag_set_cardinality(
        with_default_names(_read_mixed_points(spark, data_dir))
    )


def stored_measurement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mixed points and two classifiers' results, then query each measurement for one row per non-null cell."""
    (output, state), points = create_run_dirs(spark), table_source(
        data_dir, "point_writes"
    )
    with StreamRun(spark, output, state) as run:
        start_point_store(run, points)
        start_tasks(
            run, Config([TEMPERATURE_TASK, HUMIDITY_TASK], [MixedInput(points)])
        )
    catalog = Measurements(spark, output)
    catalog.discover(catalog.names)

    def query_cells(selection: Selection) -> DataFrame:
        table = catalog.sql(
            f"SELECT * FROM {quote_identifier(selection.measurement)}",
            selection.db,
            selection.rp,
        )
        return to_cells(table).select(
            *(lit(value).alias(name) for name, value in vars(selection).items()), "*"
        )

    empty_df = spark.createDataFrame(
        [], f"db string, rp string, measurement string, {CELL_SCHEMA}"
    ).limit(0)
    return reduce(DataFrame.union, map(query_cells, catalog.names), empty_df)


def _read_mixed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_writes")
