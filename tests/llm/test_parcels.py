"""Round-trip tests for packing records by shard, including sparsely populated shards."""

import numpy as np
import pyarrow as pa
import pytest

from feira.llm import parcels
from feira.llm.parcels import (
    pack_by_shard,
    find_records_with_shared_keys,
    unpack_records,
)


def make_random_records(count):
    records = np.random.default_rng(count).integers(0, 2**64, (3, count), np.uint64)
    records[:, ::7] = 0
    return records


@pytest.mark.parametrize(
    ("count", "shards"), [(0, 1), (1, 1), (500, 3), (500, 200), (500, 10**9)]
)
def test_partitions_records_by_shard_and_preserves_order(count, shards):
    records = make_random_records(count)
    packed = pa.table(pack_by_shard(records, records[0] % shards))
    assert unpack_records(packed["parcel"], 3).shape == records.shape
    for i, shard in enumerate(packed["shard"].to_pylist()):
        shard_records = unpack_records(packed["parcel"][i : i + 1], 3)
        assert (
            shard_records.tolist() == records[:, records[0] % shards == shard].tolist()
        )


def test_unpacks_compressed_and_uncompressed_payloads_in_same_shard():
    batches = [make_random_records(count) for count in (2, 400, 5)]
    packed = pa.Table.from_batches(
        pack_by_shard(batch, np.zeros(batch.shape[1], int)) for batch in batches
    )
    assert sorted(unpack_records(packed["parcel"], 3).T.tolist()) == sorted(
        np.hstack(batches).T.tolist()
    )


def test_skips_compression_for_sparse_shards(monkeypatch):
    monkeypatch.delattr(parcels, "pack")
    records = make_random_records(10_000)
    assert len(pack_by_shard(records, records[0] % 10**7)) > 8000


def test_finds_shared_keys_across_millions_of_shards(spark):
    def generate_records(batches):
        for batch in batches:
            yield batch["id"].to_numpy() % 90, batch["id"].to_numpy()

    result_df = find_records_with_shared_keys(
        spark.range(100), generate_records, ["key", "owner"], 10**13
    )
    assert sorted(row.owner for row in result_df.collect()) == [
        *range(10),
        *range(90, 100),
    ]
