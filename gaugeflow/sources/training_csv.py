"""Reads labelled machine logs from CSV files: one unquoted cell per feature, in training order, then the label."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    row_number,
    size,
    split,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from gaugeflow.functions.numbers import all_finite
from gaugeflow.operators.frames import with_column_evaluated_once
from gaugeflow.schemas import FEATURE_PATHS, LABELS

# Training file columns, using the dotted names from the CSV header.
CSV_COLUMNS = (*FEATURE_PATHS, "label")

# Read as strings because Spark parses NaN and `1d` as numbers. `unfit` captures lines with the wrong column count.
CSV_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*CSV_COLUMNS, "unfit")]
)

_PADDING_PATTERN = "[ \t\r]*+"
_DECIMAL_CELL_PATTERN = rf"{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder`, skipping blank lines, and apply `parse_lines`.

    `line_id` hashes the file name, line text and occurrence number, so it is stable regardless of input splits.
    """
    records = spark.read.csv(
        folder,
        CSV_SCHEMA,
        quote="",
        lineSep="\n",
        columnNameOfCorruptRecord="unfit",
        recursiveFileLookup=True,
    )
    columns_sql = ", ".join(f"`{name}`" for name in CSV_COLUMNS)
    lines = records.selectExpr(
        "_metadata.file_path AS file_name",
        f"coalesce(unfit, array_join(array({columns_sql}), ',', '')) AS line_text",
    )
    basename = substring_index("file_name", "/", -1)
    occurrence = row_number().over(
        Window.partitionBy(basename, "line_text").orderBy("file_name")
    )
    return parse_lines(
        lines.select(xxhash64(basename, "line_text", occurrence).alias("line_id"), "*")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding a `status` column and, for `ok` rows, `features` and `label`.

    The other statuses, in order of precedence, are `blank`, `header`, `wrong_width`, `bad_feature` and `bad_label`.
    """
    n_features = len(FEATURE_PATHS)
    text = col("line_text")
    features = F.slice("cells", 1, n_features)
    label = get("cells", n_features)
    status = (
        when(text.rlike(rf"^{_PADDING_PATTERN}\z"), "blank")
        .when(
            text.rlike(
                rf"^{_PADDING_PATTERN}\Q{CSV_COLUMNS[0]}\E{_PADDING_PATTERN}(?:,|\z)"
            ),
            "header",
        )
        .when(size("cells") != len(CSV_COLUMNS), "wrong_width")
        .when(
            ~text.rlike(f"^(?:{_DECIMAL_CELL_PATTERN},){{{n_features}}}")
            | ~all_finite(features),
            "bad_feature",
        )
        .when(
            substring_index(text, ",", -1).rlike(rf"^{_DECIMAL_CELL_PATTERN}\z")
            & label.isin(*LABELS),
            "ok",
        )
        .otherwise("bad_label")
    )
    cells_df = lines.withColumn("cells", split(text, ",").try_cast("array<double>"))
    is_ok = col("status") == "ok"
    return (
        with_column_evaluated_once(cells_df, "status", status)
        .withColumns(
            {"features": when(is_ok, features), "label": when(is_ok, label.cast("int"))}
        )
        .drop("cells")
    )
