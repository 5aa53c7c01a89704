"""Compute corpus-wide counts for the keys in each block.

Each block sends its sorted, distinct 64-bit hashes and local counts to range-partitioned shards.
Each shard sums the counts and responds in request order, so responses need not include the keys.
Requests and responses are packed, using about six bytes per key instead of one Spark row each. A
shard receives each key at most once per block, even if it is a hot key.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from leadmart.llm import batches

REQUEST_FIELDS = "block long, shard int, keys binary, counts binary"

# Approximate maximum number of keys per shard, used by callers to choose the shard count.
KEYS_PER_SHARD = 1_500_000


def pack(numbers: np.ndarray) -> bytes:
    """Byte-shuffle non-negative integers and compress them with Zstandard."""
    byte_planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into unsigned 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<u8").ravel()


def build_requests(
    block_id: int, keys: np.ndarray, count_mask: np.ndarray, n_shards: int
) -> dict:
    """Build a block's request rows with the `REQUEST_FIELDS` schema.

    Totals are requested for all keys, but only occurrences selected by `count_mask` are counted.
    """
    sort_idx = np.argsort(keys)
    run_starts, run_lengths = batches.get_run_bounds(
        batches.is_run_start(keys[sort_idx])
    )
    keys = keys[sort_idx[run_starts]]
    counts = batches.sum_segments(count_mask[sort_idx], run_lengths)
    shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    shard_starts, shard_sizes = batches.get_run_bounds(batches.is_run_start(shard_ids))
    shard_slices = list(map(slice, shard_starts, shard_starts + shard_sizes))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[shard_starts] = keys[shard_starts]
    return {
        "block": np.full(len(shard_slices), block_id),
        "shard": shard_ids[shard_starts].astype(np.int32),
        "keys": [pack(deltas[shard_slice]) for shard_slice in shard_slices],
        "counts": [pack(counts[shard_slice]) for shard_slice in shard_slices],
    }


def aggregate_requests(asked: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate count requests into packed `totals` for each `block` and `shard`.

    The sum of `n_counted` is the number of distinct keys with a nonzero count.
    """
    schema = "block long, shard int, totals binary, n_counted long"
    partitioned_requests = asked.repartitionById(n_shards, "shard")
    return partitioned_requests.groupBy("shard").applyInArrow(_aggregate_shard, schema)


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode a block's responses into a total count per distinct key, in ascending key order."""
    packed = responses.sort_by("shard")["totals"].to_pylist()
    return np.concatenate([np.empty(0, np.uint64), *map(unpack, packed)]).astype(
        np.int64
    )


def _aggregate_shard(asked: pa.Table) -> pa.Table:
    keys_per_request = [
        np.cumsum(unpack(deltas)) for deltas in asked["keys"].to_pylist()
    ]
    end_offsets = np.cumsum([len(keys) for keys in keys_per_request])
    keys = np.concatenate(keys_per_request)
    counts = np.concatenate([unpack(counts) for counts in asked["counts"].to_pylist()])
    sort_idx = np.argsort(keys)
    run_starts, run_lengths = batches.get_run_bounds(
        batches.is_run_start(keys[sort_idx])
    )
    totals = np.add.reduceat(counts[sort_idx], run_starts)
    counts[sort_idx] = np.repeat(totals, run_lengths)
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "totals": [
                pack(response) for response in np.split(counts, end_offsets[:-1])
            ],
            "n_counted": [np.count_nonzero(totals), *[0] * (len(asked) - 1)],
        }
    )
