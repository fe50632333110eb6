"""Helpers for whole texts inside tasks: words, their numbers, and ragged arrays."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np

ASCII_SPACE = b" \t\n\x0b\x0c\r"


class WordIndex(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number

    def numbers(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def slices(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A long text in parts that end between words, so that only one part is split at a time."""
    start = 0
    while len(data) - start > size:
        end = max(data.rfind(bytes([c]), start, start + size) for c in ASCII_SPACE)
        if end < start:
            later = (data.find(bytes([c]), start + size) for c in ASCII_SPACE)
            end = min((at for at in later if at >= 0), default=-1)
        if end < 0:
            break
        yield data[start : end + 1]
        start = end + 1
    if start < len(data):
        yield data[start:] if start else data


def spread(
    values: np.ndarray, counts: np.ndarray, wanted: np.ndarray, starts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The value runs of the wanted entries, one after another, and the length of each run."""
    if starts is None:
        starts = np.cumsum(counts) - counts
    sizes = counts[wanted]
    ends = np.cumsum(sizes)
    at = np.repeat(starts[wanted] - ends + sizes, sizes)
    at += np.arange(len(at))
    return values[at], sizes


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a public vocabulary file in ``folder`` (default: TOKENIZER_DIR).

    The file is read once where the job starts and travels with the tasks, a few MB at most.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
