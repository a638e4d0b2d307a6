from collections import Counter

import numpy as np
import pytest

from gaugeflow.llm.arrays import mix64
from gaugeflow.llm.blocks import Sharding
from gaugeflow.llm.hash_tables import TableBuilder
from gaugeflow.session import temporary_defaults


@pytest.mark.parametrize(
    ("n_keys", "sharding"),
    [(3, Sharding(4, 5)), (3000, Sharding(2, 6)), (70000, Sharding(1, 1))],
)
def test_lookup_returns_aggregated_sums_across_shard_sizes(
    spark, tmp_path, n_keys, sharding
):
    builder = TableBuilder(str(tmp_path), ["rows", "weight"], sharding)

    def pack_partial_sums(batches):
        for batch in batches:
            keys = np.arange(n_keys, dtype=np.uint64)
            yield builder.packed(
                mix64(keys),
                {"rows": np.full(n_keys, len(batch)), "weight": keys * len(batch) / 9},
            )

    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        table, summaries = builder.write(
            spark.range(0, 9, numPartitions=3).mapInArrow(
                pack_partial_sums, builder.schema
            )
        )
    sums, indices = table.lookup(mix64(np.arange(2 * n_keys, dtype=np.uint64)))
    assert sums["weight"][indices].tolist() == [*range(n_keys), *[0] * n_keys]
    assert Counter(sums["rows"]) == {9: n_keys, 0: n_keys}
    assert (summaries["rows"].total, summaries["rows"].tally) == (
        9 * n_keys,
        [0, 0, 0, 0, n_keys],
    )
