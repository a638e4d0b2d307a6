"""Subscription-based routing of points and bus messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_set,
    explode,
    explode_outer,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from gaugeflow.operators.frames import broadcast_if_small
from gaugeflow.sources.scan import with_default_names

ALL_TOPICS = "*"


def route_to_engines(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per mixed point and subscribed engine, with `engine_name` added.

    Engines with include rules receive only matching points. Other engines receive every point they do not exclude.
    Rules with a null database or retention policy neither include nor exclude anything.
    """
    db_rp = struct("db", "rp")
    rule_kind = when(isnotnull("db") & isnotnull("rp"), col("rule_kind"))
    rule_sets = (
        collect_set(when(rule_kind == name, db_rp)).alias(name)
        for name in ("include", "exclude")
    )
    exclusions = (
        when(size("include") == 0, col("exclude")).otherwise(array()).alias("unwanted")
    )
    engines = rules.groupBy("engine_name").agg(*rule_sets)
    # An engine's join keys are its included (db, rp) pairs, or null if it has none. Explode each point to match both.
    subscriptions = engines.select(
        "engine_name", exclusions, explode_outer("include").alias("wanted")
    )
    return (
        with_default_names(points)
        .withColumn("offered", explode(array(db_rp, lit(None))))
        .join(
            broadcast_if_small(subscriptions, size_of=rules),
            col("wanted").eqNullSafe(col("offered")),
        )
        .filter(~array_contains("unwanted", db_rp))
        .select("engine_name", *points.columns)
    )


def route_to_subscribers(messages: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Return one row per bus message and matching subscriber, with `interface_id` and `n_deliveries` added.

    Each entry in a subscriber's topic list is a separate subscription, so each match counts as one delivery.
    """
    subscribers = interfaces.filter("direction = 'subscriber'").select(
        "interface_id", "publisher", "topics"
    )
    matching_topics = F.filter(
        "topics", lambda pattern: (pattern == ALL_TOPICS) | (pattern == col("topic"))
    )
    return (
        messages.join(broadcast_if_small(subscribers), "publisher")
        .select(
            "interface_id",
            *messages.columns,
            array_size(matching_topics).alias("n_deliveries")
        )
        .filter("n_deliveries > 0")
    )
