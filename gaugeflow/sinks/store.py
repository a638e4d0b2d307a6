"""The point store: mixed points partitioned by database, retention policy and measurement."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gaugeflow.files import Location, safe_folder_name, safe_folder_name_expr
from gaugeflow.sinks.append_table import AppendTable
from gaugeflow.sources.scan import Selection, with_default_names

# Partition values are sanitized to be valid on any file system. The data files keep the original names.
_PARTITION_COLUMNS = {
    "db": "db_folder",
    "rp": "rp_folder",
    "measurement": "measurement_folder",
}


class PointStore:
    """Partitioned point storage. Write by appending `arrange(points)` to `table`, and query with `read`."""

    def __init__(self, location: Location) -> None:
        self.table = AppendTable(
            location, partition_by=tuple(_PARTITION_COLUMNS.values())
        )

    @staticmethod
    def arrange(points: DataFrame) -> DataFrame:
        """Add default names and partition columns. Avoids a shuffle, so large measurements are written in parallel."""
        partition_exprs = {
            partition_col: safe_folder_name_expr(col(name))
            for name, partition_col in _PARTITION_COLUMNS.items()
        }
        return with_default_names(points).withColumns(partition_exprs)

    def read(self, selection: Selection | None = None) -> DataFrame:
        """Read all stored points, or only those in `selection` using partition pruning."""
        df = self.table.read()
        return (df if selection is None else self.select(df, selection)).drop(
            *_PARTITION_COLUMNS.values()
        )

    @staticmethod
    def select(df: DataFrame, *selections: Selection) -> DataFrame:
        """Filter rows of `table` to those matching any of the selections."""

        def build_predicate(selection: Selection) -> Column:
            filters = {
                name: value
                for name, value in vars(selection).items()
                if value is not None
            }
            filters |= {
                _PARTITION_COLUMNS[name]: safe_folder_name(value)
                for name, value in filters.items()
            }
            return reduce(and_, (col(name) == value for name, value in filters.items()))

        return df.filter(reduce(or_, map(build_predicate, selections)))
