"""Accessors for point tags and fields in the wide and mixed layouts.

The wide layout has a typed column per tag and field. It suits a single measurement and allows Parquet column pruning
and predicate pushdown. The mixed layout has a tag map and one field map per type, so it can hold any measurement.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    create_map,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    regexp_extract,
    struct,
    to_json,
    when,
)

from gaugeflow.functions.numbers import is_finite

# The map column for each field type in the mixed layout. If a name is in several maps, the first takes precedence.
FIELD_MAPS = {
    "double": "fields_double",
    "bigint": "fields_int",
    "string": "fields_string",
    "boolean": "fields_bool",
}

# Wide-layout columns treated as tags unless their metadata overrides it; see `with_tag_metadata`.
TAG_COLUMNS = ("host", "topic", "asset_id")
_IS_TAG_KEY = "is_tag"

_NON_FIELD_COLUMNS = (
    "seq",
    "point_time",
    "db",
    "rp",
    "measurement",
    "tags",
    "window_start",
    "window_end",
    "model_version",
)


def quote_identifier(name: str) -> str:
    """Quote and escape a name for use as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or spaces."""
    return F.col(quote_identifier(name))


def is_mixed(points: DataFrame) -> bool:
    return "fields_double" in points.columns


def empty_map(value_type: str) -> Column:
    return create_map().cast(f"map<string,{value_type}>")


def drop_null_entries(map_name: str) -> Column:
    """Drop null-valued entries from a tag or field map. A null map becomes an empty map."""
    return coalesce(
        map_filter(map_name, lambda _, value: value.isNotNull()), create_map()
    )


def field(points: DataFrame, name: str, data_type: str = "double") -> Column:
    """Return the field with this exact name and type, or null where it is missing."""
    if is_mixed(points):
        return F.col(FIELD_MAPS[data_type])[name]
    return (
        column(name)
        if (name, data_type) in points.dtypes
        else lit(None).cast(data_type)
    )


def numeric_field(points: DataFrame, name: str) -> Column:
    """Return the field as a double, regardless of its original numeric type."""
    if is_mixed(points):
        return coalesce(
            field(points, name), field(points, name, "bigint").cast("double")
        )
    is_numeric = (
        dict(points.dtypes)
        .get(name, "")
        .startswith(("double", "float", "decimal", "bigint", "int", "smallint"))
    )
    return (column(name) if is_numeric else lit(None)).cast("double")


def with_fields(
    points: DataFrame, values: Mapping[str, Column], data_type: str
) -> DataFrame:
    """Set fields of one type, replacing existing fields with the same names regardless of their type."""
    return points.withColumns(
        updated_field_maps(values, data_type) if is_mixed(points) else dict(values)
    )


def updated_field_maps(
    values: Mapping[str, Column], data_type: str
) -> dict[str, Column]:
    """Build the field map columns that `with_fields` sets on mixed-layout points."""
    maps = {
        name: map_filter(drop_null_entries(name), lambda key, _: ~key.isin(*values))
        for name in FIELD_MAPS.values()
    }
    new_entries = map_from_arrays(lit(list(values)), array(*values.values()))
    return maps | {
        FIELD_MAPS[data_type]: map_concat(maps[FIELD_MAPS[data_type]], new_entries)
    }


def with_tag_metadata(value: Column, name: str, is_tag: bool) -> Column:
    """Alias a wide-layout column and mark it as a tag or field for downstream steps and sinks, regardless of name."""
    return value.alias(name, metadata={_IS_TAG_KEY: is_tag})


def tag_names(points: DataFrame) -> list[str]:
    """Return the tag column names of wide-layout points."""
    return [
        col.name
        for col in points.schema
        if col.metadata.get(_IS_TAG_KEY, col.name in TAG_COLUMNS)
    ]


def field_names(points: DataFrame) -> list[str]:
    """Return the field column names of wide-layout points."""
    excluded = {*tag_names(points), *_NON_FIELD_COLUMNS}
    return [name for name in points.columns if name not in excluded]


def fields_json(points: DataFrame) -> Column:
    """Serialize a point's fields as a flat, strict JSON object, omitting null, NaN and infinite values."""
    if is_mixed(points):
        return _field_maps_json()
    float_columns = {
        name for name, data_type in points.dtypes if data_type in ("double", "float")
    }
    values = [
        (
            when(is_finite(column(name)), column(name)).alias(name)
            if name in float_columns
            else column(name)
        )
        for name in field_names(points)
    ]
    return to_json(struct(*values), {"ignoreNullFields": "true"})


def _field_maps_json() -> Column:
    """Serialize each field map separately to preserve value types, then concatenate the members into one object."""
    map_names = list(FIELD_MAPS.values())

    def is_serializable(name: str, value: Column) -> Column:
        return (
            value.isNotNull() & is_finite(value)
            if name == "fields_double"
            else value.isNotNull()
        )

    def serialize_members(name: str) -> Column:
        def should_keep(key: Column, value: Column) -> Column:
            keep = is_serializable(name, value)
            for earlier_map in map_names[: map_names.index(name)]:
                keep &= ~is_serializable(earlier_map, F.col(earlier_map)[key])
            return keep

        return regexp_extract(
            to_json(map_filter(name, should_keep)), r"(?s)^\{(.*)\}\z", 1
        )

    parts = array_remove(array(*(serialize_members(name) for name in map_names)), "")
    return concat(lit("{"), array_join(parts, ","), lit("}"))
