"""Converting points between the wide, mixed and long (one row per field) layouts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    inline,
    lit,
    map_concat,
    map_entries,
    map_filter,
    struct,
    transform,
)

from gaugeflow.functions.fields import (
    FIELD_MAPS,
    column,
    field,
    field_names,
    with_tag_metadata,
    numeric_field,
    drop_null_entries,
    tag_names,
)

# The value column for each field type in the long layout.
VALUE_COLUMNS = {
    "double": "double_value",
    "bigint": "int_value",
    "string": "string_value",
    "boolean": "bool_value",
}

# The field type that each narrower Spark type is widened to.
_WIDENED_TYPES = {
    "float": "double",
    "int": "bigint",
    "smallint": "bigint",
    "tinyint": "bigint",
}


def to_wide(
    points: DataFrame, tags: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    """Convert mixed points to the wide layout, with a column per tag and field. `fields` maps names to types.

    A `double` column also accepts values sent as integers. No other types are cast.
    """
    values = {
        name: (
            numeric_field(points, name)
            if data_type == "double"
            else field(points, name, data_type)
        )
        for name, data_type in fields.items()
    }
    return points.select(
        "seq",
        "point_time",
        *(with_tag_metadata(col("tags")[name], name, is_tag=True) for name in tags),
        *(
            with_tag_metadata(value, name, is_tag=False)
            for name, value in values.items()
        ),
    )


def to_mixed(points: DataFrame) -> DataFrame:
    """Convert wide points to the mixed layout, merging tag columns into the existing `tags` map if there is one."""
    column_types = {
        name: _WIDENED_TYPES.get(data_type, data_type)
        for name, data_type in points.dtypes
    }
    tag_columns = tag_names(points)
    field_columns = field_names(points)
    if unsupported_fields := [
        name for name in field_columns if column_types[name] not in FIELD_MAPS
    ]:
        raise TypeError(
            f"a field must be a number, a string or a boolean, unlike {', '.join(unsupported_fields)}"
        )

    def build_map(names: Sequence[str], data_type: str) -> Column:
        entries = create_map(
            *(
                part
                for name in names
                for part in (lit(name), column(name).cast(data_type))
            )
        )
        return map_filter(
            entries.cast(f"map<string,{data_type}>"), lambda _, value: value.isNotNull()
        )

    maps = {"tags": build_map(tag_columns, "string")}
    if "tags" in points.columns:
        maps["tags"] = map_concat(
            map_filter(
                drop_null_entries("tags"), lambda key, _: ~key.isin(tag_columns)
            ),
            maps["tags"],
        )
    for data_type, map_name in FIELD_MAPS.items():
        maps[map_name] = build_map(
            [name for name in field_columns if column_types[name] == data_type],
            data_type,
        )
    return points.withColumns(maps).drop(*tag_columns, *field_columns)


def unpivot_fields(points: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Unpivot mixed points to one row per field: `id_columns`, `field_name`, and the value in its type's column."""

    def build_field_structs(data_type: str) -> Column:
        def entry_to_struct(entry: Column) -> Column:
            values = [
                (
                    entry["value"]
                    if column_type == data_type
                    else lit(None).cast(column_type)
                ).alias(name)
                for column_type, name in VALUE_COLUMNS.items()
            ]
            return struct(entry["key"].alias("field_name"), *values)

        return transform(
            map_entries(drop_null_entries(FIELD_MAPS[data_type])), entry_to_struct
        )

    return points.select(
        *id_columns, inline(concat(*map(build_field_structs, FIELD_MAPS)))
    )
