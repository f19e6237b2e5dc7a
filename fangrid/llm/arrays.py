"""NumPy and Arrow helpers for use inside tasks.

A list of lists is kept as flat values and `offsets`: list `i` runs from `offsets[i]` up to `offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# How much text is worked on at once. The arrays made from it then stay close to the processor's cache.
CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions `start, start + 1, ...` of every range, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_start = np.ones(len(ordered), bool)
    is_start[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_start)


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the total amount of each."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(amounts[order], starts)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and the place of each value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The value of each wanted key by binary search, or `default` where the key is absent."""
    if not len(sorted_keys):
        return np.full(len(wanted), default)
    places = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[places] == wanted, values[places], default)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a permutation of unsigned 64-bit integers in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of Arrow lists that hold no null."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def serialize_arrow(rows: pa.RecordBatch) -> bytes:
    """The rows as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def deserialize_arrow(parts: Iterable[bytes]) -> pa.Table:
    """The rows of one or more `packed` parts, in their order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(part, options=options).read_all() for part in parts
    )


def chunk_by_bytes(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts that have about `size` bytes together. A longer text is a run of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1,
        )
        yield slice(first, end)
        first = end


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `text` column has about `size` bytes.

    A worker outlives its task, so at the end Arrow gives back the memory that it has set aside.
    """
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], size):
            yield batch[rows]
    pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that are sorted by an integer `key`, in tables that each hold all the rows of their keys."""
    waiting = []
    for batch in batches:
        last_group = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group or (waiting and waiting[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.Table.from_batches(waiting)


def iter_ngram_windows(
    offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where every run of `width` symbols within one list starts, a bounded number of them at a time.

    Each list needs at least `width - 1` symbols. The starts come with offsets that say which list they belong to.
    """
    skipped = np.arange(len(offsets)) * (width - 1)
    grams_before = offsets - skipped
    for low in range(0, grams_before[-1], CHUNK_BYTES):
        bounds = np.clip(grams_before, low, low + CHUNK_BYTES)
        yield concat_ranges((bounds + skipped)[:-1], np.diff(bounds)), bounds - low


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of each text. Words lie between ASCII white space, and A to Z are lower-cased."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pieces.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    spellings = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )
