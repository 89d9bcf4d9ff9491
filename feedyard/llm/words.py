"""The words of many texts at once, as Arrow arrays; words stand between the six ASCII blanks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of bounded size; a longer text is a part of its own or ends one."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(texts) else []
    for start, end in zip(cuts, [*cuts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in a row, and where each text's words start and end; null texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # blanks at the ends leave empty words
    offsets = lists.offsets.to_numpy()
    return words.filter(pa.array(real)), np.append(0, np.cumsum(real))[offsets - offsets[0]]


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """One text for each pair of neighbouring offsets: its words joined by single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")
