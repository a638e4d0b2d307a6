"""Built-in classifiers: filters that work on batch and streaming points in either layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from gaugeflow.functions.fields import field, numeric_field, with_fields
from gaugeflow.functions.limits import NORMAL_BAND, DEFAULT_THRESHOLD, Band, above


def filter_outside_band(
    points: DataFrame,
    band: Band = NORMAL_BAND,
    field_name: str = "temperature",
    fill_missing: bool = False,
    strict_double: bool = True,
) -> DataFrame:
    """Keep the points whose field lies outside `band`.

    A missing field is treated as zero, and `fill_missing` writes that zero to the output. With `strict_double`, a
    field sent as an integer counts as missing; otherwise it is cast to double.
    """
    value = _get_reading(points, field_name, strict_double)
    alerts_df = points.filter(band.alerts(value))
    return (
        with_fields(alerts_df, {field_name: coalesce(value, lit(0.0))}, "double")
        if fill_missing
        else alerts_df
    )


def filter_above_threshold(
    points: DataFrame,
    field_name: str,
    threshold: float = DEFAULT_THRESHOLD,
    strict_double: bool = True,
) -> DataFrame:
    """Keep the points whose field exceeds `threshold`."""
    return points.filter(
        above(_get_reading(points, field_name, strict_double), threshold)
    )


def build_classifier_predicates(points: DataFrame) -> dict[str, Column]:
    """Return each built-in classifier's predicate at its default limits, keyed by the name that tasks use for it."""
    temperature = field(points, "temperature")
    return {
        "band": NORMAL_BAND.alerts(temperature),
        "temperature": above(temperature),
        "humidity": above(field(points, "humidity")),
    }


def explain_band_alerts(
    points: DataFrame, band: Band = NORMAL_BAND, field_name: str = "temperature"
) -> DataFrame:
    """Return each band alert with its reading and cause: `low`, `high`, `wrong_type` or `absent`."""
    value = field(points, field_name)
    wrong_type_value = coalesce(
        *(
            field(points, field_name, data_type).cast("string")
            for data_type in ("bigint", "string", "boolean")
        )
    )
    cause = (
        when(value < band.low, "low")
        .when(value.isNotNull(), "high")
        .when(wrong_type_value.isNotNull(), "wrong_type")
        .otherwise("absent")
    )
    return filter_outside_band(points, band, field_name).select(
        "seq",
        "point_time",
        coalesce(value, lit(0.0)).alias("reading"),
        cause.alias("cause"),
    )


def compare_bands(
    points: DataFrame,
    live_band: Band,
    trial_band: Band,
    field_name: str = "temperature",
) -> DataFrame:
    """Return the points that alert under exactly one of two bands, in a single pass. `kept_by` names that band."""
    value = field(points, field_name)
    kept_by = when(live_band.alerts(value), "live").otherwise("trial")
    return points.filter(
        live_band.alerts(value) != trial_band.alerts(value)
    ).withColumn("kept_by", kept_by)


def _get_reading(points: DataFrame, field_name: str, strict_double: bool) -> Column:
    return (
        field(points, field_name)
        if strict_double
        else numeric_field(points, field_name)
    )
