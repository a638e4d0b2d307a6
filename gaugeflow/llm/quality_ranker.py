"""Learn a quality score from pairwise document preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features, and document A is preferred to document B with probability
`sigmoid(strength_a - strength_b)`. Preferences only determine the ranking, so the classification threshold is chosen
afterwards as a quantile of all document strengths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from gaugeflow.llm.text_statistics import (
    BLANK,
    CHARACTER_CLASSES,
    count_character_classes,
    count_lines,
    repeated_words,
)
from gaugeflow.llm.texts import Words, apply_text_udf
from gaugeflow.llm.workspace import stored

TEXT_METRICS = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "repeated_words",
    "repeated_runs",
    "repeated_lines",
)
_N_KNOTS = 12
_NEWTON_STEPS = 50
# Strengths are clipped to +/- _MAX_STRENGTH and binned in steps of 0.01 to bound the histogram size.
_MAX_STRENGTH, _STEPS_PER_UNIT = 100, 100


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return a materialised table of `doc_id` and full-text `measures` per row, including null and blank texts."""

    def compute_metrics(texts: list[bytes]) -> dict[str, object]:
        words = Words(texts)
        class_counts = count_character_classes(texts)
        n_lines, n_repeated_lines = count_lines(texts)
        n_words = np.maximum(words.counts, 1)
        n_lines = np.maximum(n_lines, 1)
        columns = (
            np.sqrt(
                class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
            ),
            np.log1p(words.counts),
            np.log1p((class_counts.sum(axis=1) - class_counts[:, BLANK]) / n_words),
            np.log1p(words.counts / n_lines),
            words.sum_per_text(words.ends - words.starts <= 3) / n_words,
            repeated_words(words, 1) / n_words,
            repeated_words(words) / n_words,
            n_repeated_lines / n_lines,
        )
        offsets = np.arange(len(texts) + 1) * len(TEXT_METRICS)
        return {
            "measures": pa.ListArray.from_arrays(
                offsets, np.column_stack(columns).ravel()
            )
        }

    return stored(
        docs.select(
            "doc_id",
            apply_text_udf(compute_metrics, "measures array<double>")["measures"].alias(
                "measures"
            ),
        )
    )


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = 10_000, n_pairs: int = 20_000
) -> DataFrame:
    """Sample (`winner`, `loser`) id pairs from documents with `label` 1 and 0, respectively.

    At most `max_per_label` documents per label are used, selected by id hash. Other labels and null ids are ignored.
    The result is empty unless both labels are present.
    """

    def sample_ids(label: int) -> np.ndarray:
        doc_ids = (
            labels.filter(col("label") == label)
            .select(col("doc_id").cast("long"))
            .dropna()
        )
        return (
            doc_ids.orderBy(xxhash64("doc_id"))
            .limit(max_per_label)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    winners, losers = sample_ids(1), sample_ids(0)
    n_possible = len(winners) * len(losers)
    pair_indices = np.random.default_rng(0).choice(
        n_possible, min(n_pairs, n_possible), replace=False
    )
    rows, columns = np.divmod(pair_indices, max(len(losers), 1))
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners[rows], "loser": losers[columns]})
    )


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear ranking model. Each metric has one 0-to-1 ramp feature per interval between its `knots`."""

    knots: np.ndarray
    weights: np.ndarray

    def features(self, metrics: np.ndarray) -> np.ndarray:
        ramps = (metrics[:, :, None] - self.knots[:, :-1]) / np.maximum(
            np.diff(self.knots), 1e-6
        )
        return np.clip(ramps, 0, 1).reshape(len(metrics), len(self.weights))

    def rank(self, metrics_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `strength` for each row of `compute_text_metrics`. Identical texts get equal strength."""

        def compute_strength(metrics: pa.Array) -> pa.Array:
            return pa.array(
                (self.features(_to_metric_matrix(metrics)) * self.weights).sum(axis=1)
            )

        return metrics_df.select(
            "doc_id",
            arrow_udf(compute_strength, "double")("measures").alias("strength"),
        )


def fit_ranker(
    metrics_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker by minimising mean logistic loss on winner-minus-loser features, with a ridge `penalty`.

    At most `max_pairs` preferences are used, selected by hash. Pairs that reference an unknown document are ignored. If
    no pairs remain, the ranker assigns every document the same strength.
    """
    pair_order = (xxhash64("winner", "loser"), "winner", "loser")
    pairs = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(*pair_order)
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.column_stack(
        [pairs["winner"].to_numpy(), pairs["loser"].to_numpy()]
    ).astype(np.int64)
    train_ids = metrics_df.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    train_rows = (
        metrics_df.join(broadcast(train_ids), "doc_id", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = train_rows["doc_id"].to_numpy()
    metrics = _to_metric_matrix(train_rows["measures"].combine_chunks())
    pairs = np.searchsorted(doc_ids, pairs[np.isin(pairs, doc_ids).all(axis=1)])

    weights = np.zeros(len(TEXT_METRICS) * _N_KNOTS)
    if not len(pairs):
        return Ranker(np.zeros((len(TEXT_METRICS), _N_KNOTS + 1)), weights)
    knots = np.linspace(metrics.min(axis=0), metrics.max(axis=0), _N_KNOTS + 1, axis=1)
    features = Ranker(knots, weights).features(metrics)
    diffs = features[pairs[:, 0]] - features[pairs[:, 1]]
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = penalty * weights - error_prob @ diffs / len(pairs)
        hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs / len(
            pairs
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return Ranker(knots, weights)


def find_best_drop_fraction(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the strength quantile that best separates the labels, taking the middle candidate on ties."""
    gain_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(1 - 2 * col("label")).alias("gain"))
    )
    _, n_rows, gains = _collect_histogram(ranked.join(gain_df, "doc_id", "left"))
    if not gains.any():
        return 0.0
    cumulative_gains = np.append(0, gains.cumsum())
    best_splits = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return float(n_rows[: best_splits[len(best_splits) // 2]].sum() / n_rows.sum())


def threshold(
    ranked: DataFrame, drop_fraction: float, pass_mark: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `strength`, `score` (0 to 1) and `predicted` for every input row, regardless of its id.

    The score is a logistic function of the strength that crosses `pass_mark` at the `drop_fraction` quantile.
    `predicted` is 1 for scores of at least `pass_mark`. Documents tied at the quantile all pass.
    """
    bins, n_rows, _ = _collect_histogram(ranked.withColumn("gain", lit(0.0)))
    n_dropped_bins = np.searchsorted(
        n_rows.cumsum(), round(drop_fraction * n_rows.sum()), side="right"
    )
    edges = [*(bins[:n_dropped_bins][-1:] + 1), *bins[n_dropped_bins:][:1]]
    cutoff = float(np.mean(edges or [0])) / _STEPS_PER_UNIT - 1e-9
    score = 1 / (
        1 + exp(cutoff - col("strength") - math.log(pass_mark / (1 - pass_mark)))
    )
    scored = ranked.select("doc_id", "strength", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= pass_mark).cast("int"))


def _to_metric_matrix(metrics: pa.Array) -> np.ndarray:
    return metrics.flatten().to_numpy().reshape(-1, len(TEXT_METRICS))


def _collect_histogram(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bin_id = floor(
        greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
        * _STEPS_PER_UNIT
    )
    rows = (
        ranked.groupBy(bin_id.alias("step"))
        .agg(count("*"), coalesce(F.sum("gain"), lit(0.0)))
        .collect()
    )
    return tuple(np.array(sorted(rows), np.float64).reshape(-1, 3).T)
