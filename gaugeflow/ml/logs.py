"""Extract the asset ID and features from machine logs, which are nested JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, VariantType

from gaugeflow.functions import strict_json
from gaugeflow.functions.numbers import all_finite, is_finite
from gaugeflow.ml.sound_logs import sound_log
from gaugeflow.operators.frames import with_column_evaluated_once
from gaugeflow.schemas import ASSET_PATH, FEATURE_PATHS

BAD_RECORD_MODES = ("fail", "drop", "quarantine")


def parse_logs(
    logs: DataFrame, paths: Sequence[str] = FEATURE_PATHS, asset_path: str = ASSET_PATH
) -> DataFrame:
    """Add `asset_id` and `features` from each log's `payload`, or the `reason` it cannot be scored.

    A feature must be a finite number or a string containing only such a number. Reasons are checked in this order:
    `malformed`, `no_asset`, `missing_feature`, `bad_feature`. For the last two, `feature_name` is the first feature
    with that error.
    """
    parsed_df = with_column_evaluated_once(
        logs, "sound_log", sound_log(col("payload"), paths, asset_path)
    )

    # Fall back to value-by-value parsing only for logs that the fast path could not validate.
    needs_fallback = isnull("sound_log.asset_id")
    types_by_path = {asset_path: VariantType()} | dict.fromkeys(paths, StringType())
    document = when(
        needs_fallback,
        strict_json.as_struct(logs.sparkSession, col("payload"), types_by_path),
    )
    raw_features = when(
        needs_fallback, expr(f"array({', '.join(map(_build_document_path, paths))})")
    )
    asset_id = coalesce("sound_log.asset_id", _extract_asset_id(asset_path))
    parsed_df = with_column_evaluated_once(parsed_df, "document", document)
    parsed_df = parsed_df.withColumns(
        {"is_object": ~needs_fallback | isnotnull("document"), "asset_id": asset_id}
    )
    parsed_df = parsed_df.withColumn("texts", raw_features)
    parsed_df = parsed_df.withColumn(
        "numbers",
        coalesce("sound_log.features", col("texts").try_cast("array<double>")),
    )

    # One regex match on the concatenated values validates most logs. Only the rest need per-feature checks.
    all_numeric = array_join("texts", ",").rlike(
        rf"^{strict_json.NUMBER_PATTERN}(?:,{strict_json.NUMBER_PATTERN})*+\z"
    )
    feature_errors = when(
        needs_fallback & ~(all_finite("numbers") & all_numeric),
        transform("texts", _get_feature_error),
    )
    reason = (
        when(~col("is_object"), "malformed")
        .when(isnull("asset_id"), "no_asset")
        .when(array_contains("faults", "missing_feature"), "missing_feature")
        .when(array_contains("faults", "bad_feature"), "bad_feature")
    )
    feature_names = split(
        lit(".".join(path.rpartition(".")[2] for path in paths)), r"\."
    )
    first_invalid_feature = get(
        feature_names, array_position("faults", col("reason")).cast("int") - 1
    )
    return (
        with_column_evaluated_once(parsed_df, "faults", feature_errors)
        .withColumn("reason", reason)
        .withColumns(
            {
                "features": when(isnull("reason"), col("numbers")),
                "feature_name": first_invalid_feature,
            }
        )
        .drop("sound_log", "document", "is_object", "texts", "numbers", "faults")
    )


def _get_feature_error(text: Column) -> Column:
    is_number = text.rlike(rf"^{strict_json.NUMBER_PATTERN}\z") & is_finite(
        text.try_cast("double")
    )
    return when(text.isNull(), "missing_feature").when(~is_number, "bad_feature")


def _build_document_path(path: str) -> str:
    return "document.`" + path.replace("`", "``").replace(".", "`.`") + "`"


def _extract_asset_id(path: str) -> Column:
    return strict_json.as_string(expr(_build_document_path(path)))


def with_asset_id(logs: DataFrame, asset_path: str = ASSET_PATH) -> DataFrame:
    """Add only `asset_id`, which is null if the log is malformed or has no asset ID."""
    document = strict_json.as_struct(
        logs.sparkSession, col("payload"), {asset_path: VariantType()}
    )
    return (
        logs.withColumn("document", document)
        .withColumn("asset_id", _extract_asset_id(asset_path))
        .drop("document")
    )


def extract_features(
    logs: DataFrame, paths: Sequence[str] = FEATURE_PATHS, on_bad: str = "drop"
) -> DataFrame:
    """Run `parse_logs` and handle unscorable logs per `on_bad`: `fail` the job, `drop` them, or keep them for `quarantine`.

    Only unscorable logs retain their payload. Use `filter_scorable` and `filter_unscorable` to split the result.
    """
    if on_bad not in BAD_RECORD_MODES:
        raise ValueError(
            f"on_bad must be one of {', '.join(BAD_RECORD_MODES)}, not {on_bad!r}"
        )
    is_scorable = isnull("reason")
    parsed_df = parse_logs(logs, paths).withColumn(
        "payload", when(~is_scorable, col("payload"))
    )
    if on_bad == "fail":
        error_message = concat_ws(
            " ",
            lit("cannot score log"),
            concat("seq", lit(":")),
            "reason",
            "feature_name",
        )
        return parsed_df.filter(assert_true(is_scorable, error_message).isNull())
    return parsed_df.filter(is_scorable) if on_bad == "drop" else parsed_df


def filter_scorable(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed logs that can be scored, without their payload."""
    return parsed_df.filter("reason IS NULL").drop("payload", "reason", "feature_name")


def filter_unscorable(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed logs that cannot be scored, with their `payload`, `reason` and `feature_name`."""
    return parsed_df.filter("reason IS NOT NULL").drop("asset_id", "features")
