"""Task step that scores batches of machine logs with a random forest, producing one prediction per log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from gaugeflow.functions.fields import field, field_names, is_mixed, tag_names
from gaugeflow.ml import logs
from gaugeflow.ml.forest import Forest
from gaugeflow.operators.layouts import to_mixed
from gaugeflow.operators.profiling import stamped
from gaugeflow.operators.windows import Batches, last_points, replace_tags
from gaugeflow.streaming.micro_batch import Pass

TAG_MODES = ("own", "last")


@dataclass(frozen=True)
class Scoring:
    """Scores machine logs using the configured options.

    `log_field` is the string field that holds the log. With `tags="last"`, a prediction takes the tags of the last
    scorable point in its batch. `profiling` adds the producer timestamp `ts` and the two processing timestamps.
    `on_bad` controls whether an unscorable log fails the task, is dropped, or goes to the task's quarantine.
    """

    log_field: str = "payload"
    tags: str = "own"
    profiling: bool = False
    on_bad: str = "quarantine"

    def __post_init__(self) -> None:
        for name, allowed in (("tags", TAG_MODES), ("on_bad", logs.BAD_RECORD_MODES)):
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {', '.join(allowed)}, not {getattr(self, name)!r}"
                )

    @property
    def needs_whole_windows(self) -> bool:
        """Whether scoring must wait for complete windows.

        With `tags="own"`, each prediction depends on a single log, so there is no wait and late logs are not dropped.
        """
        return self.tags == "last"

    def score(self, batches: Batches, micro_batch: Pass, forest: Forest) -> DataFrame:
        """Score each log's point, keeping its timestamp, replacing its fields with `prediction` and adding an `asset_id` tag."""
        points_df = batches.points
        input_columns = {"payload": field(points_df, self.log_field, "string")}
        if self.profiling:
            input_columns["ts"] = coalesce(field(points_df, "ts"), lit(0.0))
        passthrough_columns = points_df.drop(
            *field_names(points_df), "asset_id"
        ).columns
        input_df = points_df.select(
            *passthrough_columns,
            *(column.alias(name) for name, column in input_columns.items()),
        )

        def predict(df: DataFrame) -> DataFrame:
            parsed_df = logs.extract_features(df, forest.feature_paths, self.on_bad)
            return forest.predict(parsed_df).drop("features", "vote_share")

        scored_df = stamped(input_df, predict) if self.profiling else predict(input_df)
        if self.on_bad == "quarantine":
            micro_batch.set_aside(
                logs.filter_unscorable(micro_batch.reuse(scored_df)).drop("prediction")
            )
        predictions_df = logs.filter_scorable(scored_df).withColumn(
            "model_version", lit(forest.version)
        )
        if self.tags == "last":
            predictions_df = with_last_tags(
                micro_batch.reuse(predictions_df), batches.keys
            )
        return to_mixed(predictions_df) if is_mixed(points_df) else predictions_df


def with_last_tags(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite each prediction's tags, except `asset_id`, with those of the latest prediction with the same `keys`.

    The latest prediction is unchanged, so this can be reapplied to its output combined with later predictions.
    """
    tag_columns = (
        ["tags"]
        if "tags" in predictions_df.columns
        else tag_names(predictions_df.drop("asset_id", *keys))
    )
    if not tag_columns:
        return predictions_df
    latest_df = last_points(
        predictions_df.select(*keys, "point_time", "seq", *tag_columns), keys
    )
    return (
        replace_tags(predictions_df, latest_df, keys, tag_columns)
        .drop("retagged")
        .to(predictions_df.schema.toNullable())
    )
