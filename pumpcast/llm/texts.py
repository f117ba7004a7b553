"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_ROW = 256
_SPAN_BATCH_SIZE = 2**15


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def chunk_by_bytes(texts: pa.Array, n_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``n_bytes``, which bound the working memory. No text is ever cut."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // n_bytes)) + 1
    return (
        texts[start:stop] for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive runs of the given sizes begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every start and size, one after the other."""
    edges = sizes_to_offsets(sizes)
    return np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)


class Words:
    """Words are numbered through the whole batch: text ``i`` has those from ``first[i]`` up to ``first[i + 1]``.

    ``data`` holds the texts, each followed by a line feed; ``starts`` and ``ends`` locate the words in it.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self._blank = is_whitespace(self.data)
        edges = np.flatnonzero(np.diff(self._blank, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int) -> np.ndarray:
        """The first word of every run of ``length`` words that lies within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, first: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """The runs of words that begin at ``first``, joined by single spaces."""
        joined, places = self._single_spaced
        starts = places[first]
        ends = places[first + lengths] - 1
        parts = (
            slice(at, at + _SPAN_BATCH_SIZE)
            for at in range(0, len(first), _SPAN_BATCH_SIZE)
        )
        return chain.from_iterable(
            [
                joined[start:end]
                for start, end in zip(starts[part].tolist(), ends[part].tolist())
            ]
            for part in parts
        )

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        kept = ~self._blank
        kept[self.ends] = True
        joined = self.data[kept]
        places = sizes_to_offsets(self.ends - self.starts + 1)
        joined[places[1:] - 1] = 0x20
        return joined.tobytes(), places
