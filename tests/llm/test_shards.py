"""Tests that arrays are routed to their shards without data loss, whether or not shards share a lane."""

import numpy as np
import pyarrow as pa
import pytest

from wardlake.llm.shards import (
    PAYLOAD_SCHEMA,
    ShardLayout,
    partition_by_lane,
    map_shards,
    plan_shard_layout,
)


@pytest.mark.parametrize(
    "routes", [ShardLayout(shards=5, lanes=5), ShardLayout(shards=301, lanes=4)]
)
def test_each_shard_receives_its_values_exactly_once(spark, routes):
    def partition_arrays(num_lanes, arrays):
        return partition_by_lane(num_lanes, (arrays[0] % routes.shards, arrays))

    def partition_batches(batches):
        return (
            partition_arrays(routes.lanes, [batch["id"].to_numpy()])
            for batch in batches
        )

    def collect_shard_values(shard, arrays):
        return pa.record_batch(
            {"shard": [shard], "values": [np.sort(arrays[0]).astype(np.int64)]}
        )

    # Leave lane 1 empty.
    values_df = spark.range(3000, numPartitions=3).filter(
        f"id % {routes.shards} % {routes.lanes} != 1"
    )
    payloads_df = values_df.mapInArrow(partition_batches, PAYLOAD_SCHEMA)
    result_df = map_shards(
        payloads_df,
        routes,
        1,
        partition_arrays,
        collect_shard_values,
        "shard long, values array<long>",
    )
    assert payloads_df.count() == 3 * (routes.lanes - 1)
    assert sorted(result_df.collect()) == [
        (
            shard,
            (
                []
                if shard % routes.lanes == 1
                else list(range(shard, 3000, routes.shards))
            ),
        )
        for shard in range(routes.shards)
    ]


@pytest.mark.parametrize("total", [None, 10**6, 10**10, 10**14])
def test_layout_bounds_shard_size_and_task_fan_out(spark, total):
    num_shards, num_lanes = plan_shard_layout(spark, total, per_shard=10**6)
    assert num_shards * 10**6 >= (total or 0)
    assert spark.sparkContext.defaultParallelism <= num_lanes <= min(num_shards, 10_000)
    assert num_shards <= num_lanes**2
