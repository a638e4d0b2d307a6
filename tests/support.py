"""Test helpers for building tables and reading results, plus pure-Python reference implementations."""

import json
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.jobs.catalog import load_expected_sql
from gaugeflow.schemas import FEATURE_KEYS, READINGS_SCHEMA
from gaugeflow.sources.tables import TABLE_SCHEMAS, Source, table_path

Record = dict[str, Any]

START = datetime(2025, 3, 3, 18, tzinfo=UTC)

# Columns compared with a tolerance because rounding depends on summation order. All others must match exactly.
_APPROX_COLUMN_PATTERN = re.compile(r"mean|average|median|deviation|dew_point|_limit$")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(
    seq: int, temperature: float | None, seconds: float | None = None, **overrides: Any
) -> Record:
    point_time = at(seq if seconds is None else seconds)
    return {
        "seq": seq,
        "point_time": point_time,
        "host": "gw",
        "topic": "hall",
        "temperature": temperature,
    } | overrides


def make_arrow_table(rows: Sequence[Record], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: Sequence[Record], schema: str = READINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Sequence[Record], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


class StreamInputDir:
    """Input directory for a streaming file source, to which tests add one Parquet file at a time."""

    def __init__(self, folder: Path, schema: str = READINGS_SCHEMA) -> None:
        folder.mkdir(parents=True)
        self.source = Source(str(folder), schema)
        self._n_files = 0

    def deliver(self, rows: Sequence[Record]) -> Source:
        path = Path(self.source.path) / f"{self._n_files:04d}.parquet"
        staging_path = path.with_name(f"_{path.name}")
        write_table(staging_path, rows, self.source.schema)
        # The streaming file source processes files in modification time order.
        os.utime(staging_path, (1_700_000_000 + self._n_files,) * 2)
        staging_path.rename(path)
        self._n_files += 1
        return self.source


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def read_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist(
        maps_as_pydicts="strict"
    )


def without_copies(rows: Iterable[Record]) -> list[Record]:
    return list({row["seq"]: row for row in rows}.values())


def collect_seqs(df: DataFrame) -> list[int]:
    return sorted(row.seq for row in df.select("seq").collect())


def select_fields(row: Mapping[str, Any], *names: str) -> Record:
    return {name: row[name] for name in names}


def run_reference_sql(job: str, data_dir: str) -> list[Record]:
    """Run a job's reference SQL in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.register(
                table_name, pq.read_table(table_path(data_dir, table_name))
            )
        return connection.sql(load_expected_sql()[job]).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Sequence[Record], expected: Sequence[Record]
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_rows = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_exact_sort_key),
        sorted(expected, key=_exact_sort_key),
        strict=True,
    ):
        exact_fields_match = (
            actual_row.keys() == expected_row.keys()
            and _exact_sort_key(actual_row) == _exact_sort_key(expected_row)
        )
        assert exact_fields_match and all(
            _is_close(actual_row[name], expected_row[name])
            for name in actual_row
            if _APPROX_COLUMN_PATTERN.search(name)
        ), (actual_row, expected_row)


def _exact_sort_key(row: Record) -> str:
    def normalize(value: Any) -> Any:
        if isinstance(value, dict):
            return sorted(value.items())
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    exact_columns = (
        name
        for name in sorted(row)
        if not (_APPROX_COLUMN_PATTERN.search(name) and isinstance(row[name], float))
    )
    return repr([normalize(row[name]) for name in exact_columns])


def _is_close(actual: float | None, expected: float | None) -> bool:
    return actual == expected or math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=1e-9
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def alerts(temperature: float | None) -> bool:
    return temperature is None or temperature < 20 or temperature > 25


def parse_strict_json_object(text: str | None) -> Record | None:
    """Parse a single strict JSON object, or return None. Integers outside the int64 range become floats."""

    def parse_finite_float(literal: str) -> float:
        if not math.isfinite(value := float(literal)):
            raise ValueError(literal)
        return value

    def parse_integer(literal: str) -> int | float:
        return (
            int(literal)
            if -(2**63) <= int(literal) < 2**63
            else parse_finite_float(literal)
        )

    try:
        parsed = json.loads(
            text or "",
            parse_float=parse_finite_float,
            parse_int=parse_integer,
            parse_constant=parse_finite_float,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_message_fields(message: Record) -> Record:
    """Return the scalar payload fields of a bus message, or an empty dict if the message is invalid."""
    payload = (message["topic"] and parse_strict_json_object(message["payload"])) or {}
    scalars = {
        name: value
        for name, value in payload.items()
        if isinstance(value, (bool, int, float, str))
    }
    return {
        _sanitize_surrogates(name): _sanitize_surrogates(value)
        for name, value in scalars.items()
    }


def _sanitize_surrogates(value: Any) -> Any:
    """Replace unpaired surrogates, which cannot be encoded as UTF-8."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


def parse_machine_log(text: str | None) -> tuple[str, tuple[float, ...]] | None:
    """Return the asset and features of a machine log, or None if it cannot be scored."""
    try:
        document = parse_strict_json_object(text)
        asset = document["NameOFLog"]
        values = [document["Message"]["Log"][key] for key in FEATURE_KEYS]
        features = [
            (
                parse_strict_json_object(f'{{"n":{v}}}')["n"]
                if isinstance(v, str) and v == v.strip()
                else v
            )
            for v in values
        ]
    except (KeyError, TypeError):
        return None
    is_valid = isinstance(asset, str) and all(
        type(feature) in (int, float) for feature in features
    )
    return (asset, tuple(map(float, features))) if is_valid else None
