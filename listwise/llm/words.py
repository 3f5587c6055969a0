"""Splitting Arrow batches of texts into words, with each distinct word named once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words of a batch: text i has the codes[bounds[i]:bounds[i + 1]], positions in ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space; a null or blank text has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.equal(words, "")
    if pc.any(blank).as_py():
        firsts = np.cumsum(counts) - counts
        counts = counts - np.add.reduceat(blank.to_numpy(zero_copy_only=False).astype(np.int64), firsts)
        words = words.filter(pc.invert(blank))
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)]),
                 encoded.dictionary)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """First text and number of texts of parts that hold about ``max_bytes`` each; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield first, stop - first
        first = stop


class WordGroup(NamedTuple):
    """The texts of a batch that share their keys: each has the next sizes[i] codes."""

    keys: list
    texts: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    vocabulary: pa.Array


def word_groups(texts: pa.Array, keys: list[pa.Array]) -> Iterator[WordGroup]:
    """Words of the texts by key, each group with its own vocabulary in the order of bytes."""
    words = split_words(texts)
    order = pc.array_sort_indices(words.vocabulary).to_numpy(zero_copy_only=False)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    codes, vocabulary = rank[words.codes], words.vocabulary.take(pa.array(order))
    group = np.zeros(len(texts), np.int64)
    for key in keys:
        encoded = key.dictionary_encode()
        group = group * (len(encoded.dictionary) + 1) + encoded.indices.to_numpy(zero_copy_only=False)
    _, first, member = np.unique(group, return_index=True, return_inverse=True)
    by_group, ends = np.argsort(member, kind="stable"), np.cumsum(np.bincount(member))
    number = np.zeros(len(order), np.int64)
    for at, start, stop in zip(first.tolist(), [0, *ends[:-1]], ends):
        chosen = by_group[start:stop]
        sizes = words.bounds[chosen + 1] - words.bounds[chosen]
        own = codes[spread(words.bounds[chosen], sizes)]
        used = np.flatnonzero(np.bincount(own, minlength=len(order)))
        number[used] = np.arange(len(used))
        yield WordGroup([key[at].as_py() for key in keys], chosen, number[own], sizes, vocabulary.take(pa.array(used)))


def packed(words: pa.Array) -> str:
    """Words as one text, which Spark moves and stores faster than a list; none may hold a line feed."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py()


def unpacked(words: pa.StringScalar) -> pa.Array:
    found = pc.split_pattern(pa.array([words.as_py()], pa.string()), "\n").values
    return found if words.as_py() else found.slice(0, 0)


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with each byte replaced by its entry in ``table``, which leaves non-ASCII bytes alone."""
    texts = texts if texts.type == pa.string() else texts.cast(pa.string())
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(table) if data is not None else b"")
    return pa.StringArray.from_buffers(len(texts), offsets, data, None, 0, texts.offset)
