"""Running totals of streaming query progress metrics."""

import threading
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)


class ProgressTotals(StreamingQueryListener):
    """Accumulates observed metrics, custom counters and late row counts for each streaming query.

    A listener is needed because Spark reports progress after each committed batch but retains only recent reports.
    """

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._totals: dict[str, Counter[str]] = defaultdict(Counter)
        self._last_batch: dict[str, int] = {}

    def of(self, stream_name: str) -> Counter[str]:
        with self._lock:
            return self._totals[stream_name].copy()

    def add(self, progress: StreamingQueryProgress) -> None:
        """Add a batch's metrics to the totals, skipping batches that were already counted."""
        counts: Counter[str] = Counter()
        for metrics in progress.observedMetrics.values():
            counts.update(metrics.asDict())
        if n_late := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            counts.update(dropped_late=n_late)
        with self._lock:
            if counts and progress.batchId > self._last_batch.get(progress.name, -1):
                self._last_batch[progress.name] = progress.batchId
                self._totals[progress.name].update(counts)

    def count(self, stream_name: str, counts: Mapping[str, int]) -> None:
        with self._lock:
            self._totals[stream_name].update(counts)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self.add(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        pass
