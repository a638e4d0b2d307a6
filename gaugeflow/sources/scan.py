"""Filters mixed points by database, retention policy and measurement."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from gaugeflow.schemas import DEFAULT_DB, DEFAULT_RP


class ScopeError(ValueError):
    """Raised when a read targets a database and retention policy outside its declared scope."""


def with_default_names(points: DataFrame) -> DataFrame:
    """Replace null or empty database and retention policy names with the defaults."""
    defaults = {"db": DEFAULT_DB, "rp": DEFAULT_RP}
    return points.withColumns(
        {
            name: coalesce(nullif(name, lit("")), lit(default))
            for name, default in defaults.items()
        }
    )


@dataclass(frozen=True)
class Selection:
    """Selects the points of one measurement, or of all if `measurement` is None. Names must match exactly."""

    db: str
    rp: str = DEFAULT_RP
    measurement: str | None = None

    def within(self, scope: Collection[tuple[str, str]]) -> "Selection":
        """Return this selection, or raise `ScopeError` if its database and retention policy are not in `scope`."""
        if (self.db, self.rp) not in scope:
            declared = ", ".join(f"{db}.{rp}" for db, rp in scope)
            raise ScopeError(
                f"{self.db}.{self.rp} is outside the declared scope ({declared})"
            )
        return self

    def overlaps(self, other: "Selection") -> bool:
        same_db_rp = (self.db, self.rp) == (other.db, other.rp)
        return same_db_rp and (
            None in (self.measurement, other.measurement)
            or self.measurement == other.measurement
        )

    def scan(self, points: DataFrame) -> DataFrame:
        """Return the matching batch or streaming points. Filters on the stored columns to allow predicate pushdown."""
        predicate = _matches_name("db", self.db, DEFAULT_DB) & _matches_name(
            "rp", self.rp, DEFAULT_RP
        )
        if self.measurement is not None:
            predicate &= col("measurement") == self.measurement
        return with_default_names(points.filter(predicate))


def _matches_name(column: str, name: str, default: str) -> Column:
    return (
        col(column).isNull() | col(column).isin("", name)
        if name == default
        else col(column) == name
    )
