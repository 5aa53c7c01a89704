"""Array helpers for the work that happens inside a task."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmart.llm.shipping import ship_package

# The multipliers of the SplitMix64 generator: its golden-ratio step, then those of its finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    fields: str,
) -> DataFrame:
    """Like `mapInArrow`, for a function that yields plain columns by name."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, schema)

    return rows.mapInArrow(typed, struct)


def to_record_batch(columns: Mapping, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the given types from Arrow or numpy arrays or lists. Absent columns are null."""
    size = len(next(iter(columns.values())))
    absent = (field for field in schema if field.name not in columns)
    nulls = {field.name: pa.nulls(size, field.type) for field in absent}
    return pa.RecordBatch.from_pydict({**columns, **nulls}, schema)


def iter_column_batches(
    rows: Iterable[Sequence], names: Sequence[str], size: int = 4096
) -> Iterator[dict]:
    """Turn a stream of rows into named columns, at most `size` rows at a time."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield dict(zip(names, zip(*chunk, strict=True), strict=True))


def take(
    batch: pa.RecordBatch, names: Iterable[str], rows: np.ndarray
) -> dict[str, pa.Array]:
    """Some columns of a batch at the given row numbers."""
    return {name: batch[name].take(rows) for name in names}


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices that weigh at most `limit`; a heavier row is a slice of its own."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(totals, totals[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most `limit` bytes of `text`, or a single row."""
    for batch in batches:
        for rows in slice_by_weight(byte_lengths(batch["text"]), limit):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `key` so that no group spans two of them.

    A group is held in memory, so the caller must have bounded its size.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        elif held and held[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The length in bytes of each non-null text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of non-null texts, one after the other, without copying them."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.empty(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as a Python `bytes` object."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text: its runs of characters other than ASCII white space."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The number of elements of each list."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number values in order of first appearance; also return the distinct values in that order."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive stretches, which may be empty."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def get_run_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ordered pairs of unsigned 64-bit numbers."""
    return mix64(mix64(first + GOLDEN_GAMMA) + second)


def search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: whether each wanted key is there, and the places of those that are."""
    places = np.searchsorted(keys, wanted)
    found = places < len(keys)
    found[found] = keys[places[found]] == wanted[found]
    return found, places[found]
