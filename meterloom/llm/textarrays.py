"""Word hashing of whole batches of texts with numpy, inside Spark tasks.

A batch of texts is joined into one byte buffer; word borders and a 64-bit hash
of every word come from vectorised passes over it, so no Python object is made
per word. A word is a run of bytes other than space and the controls 9 to 13;
A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_WORDS = 5
CHUNK_BYTES = 500_000


class Words(NamedTuple):
    """The words of several texts, text after text."""

    hashes: np.ndarray  #: uint64, one per word
    starts: np.ndarray  #: first byte of each word in ``buffer``
    ends: np.ndarray  #: one past its last byte
    pointer: np.ndarray  #: words of text i: pointer[i] to pointer[i + 1]
    buffer: np.ndarray  #: lower-cased bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (index of the first, UTF-8 texts) in runs of about ``limit`` bytes; null is empty.

    A longer text makes a run of its own, so memory follows the longest text.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if held and size + len(data) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def split_words(texts: list[bytes]) -> Words:
    """Find and hash every word of the texts."""
    buffer = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    buffer = buffer + np.where((buffer >= 65) & (buffer <= 90), 32, 0).astype(np.uint8)
    inside = ~((buffer == 32) | ((buffer >= 9) & (buffer <= 13)))
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    powers = np.full(len(buffer), BASE, dtype=np.uint64)
    powers[0] = 1
    sums = np.cumsum(buffer * np.cumprod(powers, out=powers), dtype=np.uint64)
    back = np.full(len(buffer), BASE_INVERSE, dtype=np.uint64)
    back[0] = 1
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * np.cumprod(back, out=back)[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    pointer = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return Words(hashes, starts, ends, pointer, buffer)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; a shorter text is one run of all its words.

    Returns the hashes, text after text, and each text's pointer into them.
    """
    counts = np.diff(words.pointer)
    total = len(words.hashes)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    pointer = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(pointer[-1]) - pointer[text] + words.pointer[text]
    stop = words.pointer[text + 1]
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        here = at + k
        value = words.hashes[np.minimum(here, total - 1)] if total else out
        out = out * np.uint64(BASE) + np.where(here < stop, value, np.uint64(0))
    return mix(out), pointer
