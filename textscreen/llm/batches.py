"""Arrow helpers for work on whole texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from textscreen.session import broadcast

SLICE_BYTES = 4 << 20
CACHE_BYTES = 48 << 20


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs whose ``sizes`` add up to about ``limit``. No row is ever split."""
    sizes = sizes.fill_null(0).to_numpy()
    run = (np.cumsum(sizes) - sizes) // limit
    firsts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(sizes)]))


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The ``doc_id`` and ``text`` columns of a task in bounded runs, with null texts as empty."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"])):
            yield batch["doc_id"][rows], _to_non_null_strings(batch["text"][rows])


def map_texts(
    text: Column | str, work: Callable[[pa.Array], pa.Array], result: str
) -> Column:
    """Apply ``work`` to bounded runs of a text column, with null texts as empty.

    ``work`` is broadcast, so a model that it is bound to is unpacked once per Python worker.
    """
    shared = broadcast(work)

    @arrow_udf(result)
    def on_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_size(pc.binary_length(texts)):
                yield shared.value(_to_non_null_strings(texts[rows]))

    return on_texts(text)


def _to_non_null_strings(texts: pa.Array) -> pa.StringArray:
    return texts.cast(pa.string()).fill_null("")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the position at which each starts, plus the end."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8(content: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The inverse of ``utf8_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, plus the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of some consecutive runs: the number of its run, and its place in it."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def encode_word_lists(
    words: pa.ListArray, spell: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """The ids of each list of words, end to end; ``spell`` gets only the distinct words."""
    coded = words.values.dictionary_encode()
    spelled = spell(coded.dictionary).take(coded.indices)
    return pa.ListArray.from_arrays(spelled.offsets.take(words.offsets), spelled.values)


class WordCache:
    """Spells words as token ids, and remembers up to ``capacity`` bytes of them."""

    def __init__(
        self, spell: Callable[[list[str]], list[list[int]]], capacity: int = CACHE_BYTES
    ) -> None:
        self._spell, self._capacity = spell, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """The ids of each list of words, end to end."""
        return encode_word_lists(words, self._look_up)

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        asked = pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        slots = np.full(len(distinct), -1)
        slots[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new = distinct.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new))
        spelled = (
            pa.array(self._spell(new[rows].to_pylist()), self._ids.type)
            for rows in slice_by_size(pc.binary_length(new), SLICE_BYTES // 64)
        )
        self._ids = pa.concat_arrays([self._ids, *spelled])
        self._words = pa.concat_arrays([self._words, new])
        found = self._ids.take(slots)
        # Frequent words turn up early, so the older half is the one worth keeping.
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            older = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older], self._ids[older]
        return found
