"""Exposes an output directory to SQL as one table per measurement, queryable by its exact name."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import astuple
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    lit,
    map_keys,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import StructField

from gaugeflow.functions.fields import (
    FIELD_MAPS,
    is_mixed,
    drop_null_entries,
    quote_identifier,
)
from gaugeflow.operators.layouts import VALUE_COLUMNS
from gaugeflow.schemas import DEFAULT_RP, SENSOR_DB
from gaugeflow.sinks.merge_table import MergeTable
from gaugeflow.sinks.outputs import Outputs
from gaugeflow.sinks.store import PointStore
from gaugeflow.sources.scan import Selection

# For each column kind, the map column that stores it in the mixed-point schema.
_MAP_COLUMNS_BY_KIND = {"tag": "tags"} | {
    name.removeprefix("fields_"): name for name in FIELD_MAPS.values()
}
_MEASUREMENT_KEY_COLUMNS = ("db", "rp", "measurement")
_ORDER_COLUMNS = ("point_time", "seq")
_VALUE_COLUMNS_DDL = ", ".join(
    f"{name} {data_type}" for data_type, name in VALUE_COLUMNS.items()
)
CELL_SCHEMA = f"seq bigint, point_time timestamp, column_position int, column_name string, column_kind string, {_VALUE_COLUMNS_DDL}"


class Measurements:
    """A snapshot of the point store, results tables and merge tables in an output directory.

    Mixed points are flattened to `point_time`, `seq` and one column per tag or field with a non-null value anywhere in
    the measurement, sorted by name. Conflicting names are disambiguated as `name::kind`. Tables of the same
    measurement are unioned, and rows from a merge table replace earlier rows with the same `seq`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._session = _create_case_sensitive_session(spark)
        outputs = Outputs(self._session, folder)
        self._in_store: set[Selection] = set()
        if outputs.store.table.exists():
            self._store = outputs.store.table.read()
            self._in_store = {
                Selection(*row)
                for row in self._store.select(*_MEASUREMENT_KEY_COLUMNS)
                .distinct()
                .collect()
            }
        self._tables: dict[Selection, list[tuple[DataFrame, bool]]] = defaultdict(list)
        for name, table in outputs.labelled_tables():
            self._tables[name].append((table.read(), isinstance(table, MergeTable)))
        self._columns: dict[Selection, list[tuple[str, str]]] = {}
        self.names = sorted({*self._tables, *self._in_store}, key=astuple)

    def sql(
        self, statement: str, db: str = SENSOR_DB, rp: str = DEFAULT_RP
    ) -> DataFrame:
        """Query the measurements of one database and retention policy. Backtick-quote names with special characters.

        Column names are also case-sensitive, both in the statement and in later operations on its result.
        """
        in_scope = (name for name in self.names if (name.db, name.rp) == (db, rp))
        tokens = set(re.findall(r"\w+", statement))
        referenced = [
            name
            for name in in_scope
            if name.measurement in tokens
            or quote_identifier(name.measurement) in statement
        ]
        self.discover(referenced)
        for name in referenced:
            self._table(name).createOrReplaceTempView(
                quote_identifier(name.measurement)
            )
        return self._session.sql(statement)

    def discover(self, names: Iterable[Selection]) -> None:
        """Infer and cache the columns of these measurements in a single pass, skipping any already cached."""
        uncached = [name for name in names if name not in self._columns]
        mixed_dfs = [
            points
            for name in uncached
            for points, _ in self._tables[name]
            if is_mixed(points)
        ]
        if stored := self._in_store.intersection(uncached):
            mixed_dfs.append(
                self._store
                if stored == self._in_store
                else PointStore.select(self._store, *stored)
            )
        self._columns |= {name: [] for name in uncached}
        if mixed_dfs:
            keys = inline(
                concat(*(_get_map_keys(kind) for kind in _MAP_COLUMNS_BY_KIND))
            )
            keys_df = reduce(
                DataFrame.union,
                (
                    points.select(*_MEASUREMENT_KEY_COLUMNS, keys)
                    for points in mixed_dfs
                ),
            ).distinct()
            for *measurement_key, key, kind in sorted(keys_df.collect()):
                self._columns[Selection(*measurement_key)].append((key, kind))

    def _table(self, name: Selection) -> DataFrame:
        key_counts = Counter(
            [*_ORDER_COLUMNS, *(key for key, _ in self._columns[name])]
        )
        flattened_columns = [
            col(_MAP_COLUMNS_BY_KIND[kind])[key].alias(
                key if key_counts[key] == 1 and "::" not in key else f"{key}::{kind}",
                metadata={"key": key, "kind": kind},
            )
            for key, kind in self._columns[name]
        ]
        result_df = (
            PointStore.select(self._store, name).select(
                *_ORDER_COLUMNS, *flattened_columns
            )
            if name in self._in_store
            else None
        )
        for points, is_merged in self._tables[name]:
            wide_df = (
                points.select(*_ORDER_COLUMNS, *flattened_columns)
                if is_mixed(points)
                else points
            )
            if (
                result_df is not None
                and is_merged
                and "seq" in wide_df.columns
                and "seq" in result_df.columns
            ):
                result_df = result_df.join(
                    wide_df.select("seq").distinct(), "seq", "left_anti"
                )
            result_df = (
                wide_df
                if result_df is None
                else result_df.unionByName(wide_df, allowMissingColumns=True)
            )
        return result_df


def to_cells(df: DataFrame) -> DataFrame:
    """Unpivot flattened mixed points to one row per non-null value: `seq`, time, column metadata and typed value."""

    def build_value_sql(field: StructField) -> str:
        column_by_type = {field.dataType.simpleString(): quote_identifier(field.name)}
        value_exprs = (
            f"{column_by_type.get(data_type, f'NULL::{data_type}')} AS {name}"
            for data_type, name in VALUE_COLUMNS.items()
        )
        return f"if({quote_identifier(field.name)} IS NULL, NULL, struct({', '.join(value_exprs)}))"

    def get_field_metadata(metadata_key: str) -> Column:
        return lit([field.metadata[metadata_key] for field in fields]).cast(
            "array<string>"
        )[col("pos")]

    fields = df.drop(*_ORDER_COLUMNS).schema.fields
    cells = expr(f"array({', '.join(map(build_value_sql, fields))})").cast(
        f"array<struct<{_VALUE_COLUMNS_DDL}>>"
    )
    non_null_df = df.select("seq", "point_time", posexplode(cells)).filter(
        "col IS NOT NULL"
    )
    metadata_columns = (col("pos") + 1).alias("column_position"), get_field_metadata(
        "key"
    ).alias("column_name")
    return non_null_df.select(
        "seq",
        "point_time",
        *metadata_columns,
        get_field_metadata("kind").alias("column_kind"),
        "col.*",
    )


def _get_map_keys(kind: str) -> Column:
    keys = map_keys(drop_null_entries(_MAP_COLUMNS_BY_KIND[kind]))
    return transform(
        keys, lambda key: struct(key.alias("key"), lit(kind).alias("kind"))
    )


def _create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a separate session so that temp views and case sensitivity do not affect the caller's session."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.variable.substitute", "false")
    return session
