"""Suffix order of a text by induced sorting, with queues that spill to disk.

Only suffixes that begin a rising run of characters are sorted directly; the
order of all others follows from them in two sweeps over the alphabet.  A sweep
takes suffixes from a priority queue by their first character, in order of
arrival, and sends each one's left neighbour into the queue.  Tuples carry the
length of the prefix shared with the suffix before, so neighbours in the result
need not be compared again.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

#: Suffixes that the queues of one sweep hold in memory before they write to disk.
IN_MEMORY = 16_000_000

#: Suffixes handled in one step.
STEP = 1_000_000

Batch = tuple[np.ndarray, np.ndarray]


class SuffixQueue:
    """Batches of (suffix, shared prefix) by first character, first in, first out."""

    def __init__(self, folder: str, in_memory: int = IN_MEMORY):
        self._folder, self._room, self._files = folder, in_memory, 0
        self._batches: dict[int, list[Batch | str]] = defaultdict(list)

    def add(self, character: int, batch: Batch) -> None:
        self._room -= len(batch[0])
        if self._room < 0:
            self._files += 1
            path = os.path.join(self._folder, f"{self._files}.npy")
            np.save(path, np.stack([batch[0], batch[1].astype(batch[0].dtype)]))
            self._room += len(batch[0])
            self._batches[character].append(path)
        else:
            self._batches[character].append(batch)

    def batches(self, character: int, backwards: bool = False) -> Iterator[Batch]:
        """What came for a character, those added meanwhile too, joined to large batches; backwards, last first."""
        queue, at = self._batches[character], 0
        while at < len(queue):
            joined, size = [], 0
            while at < len(queue) and size < STEP:
                found = queue[-1 - at] if backwards else queue[at]
                joined.append(np.load(found) if isinstance(found, str) else found)
                size += len(joined[-1][0])
                at += 1
            suffixes, shared = (np.concatenate(part) for part in zip(*(joined[::-1] if backwards else joined)))
            yield (suffixes[::-1], shared[::-1]) if backwards else (suffixes, shared)


def _runs_and_rises(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the run of equal characters at each place, and whether a greater one follows it."""
    changes = np.flatnonzero(text[1:] != text[:-1]) + 1
    ends = np.append(changes, len(text))
    lengths = np.diff(ends, prepend=0)
    rises = np.append(text[changes] > text[changes - 1], True)
    return np.repeat(ends, lengths) - np.arange(len(text)), np.repeat(rises, lengths)


def _sorted_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> Batch:
    """Seeds by their first ``depth`` characters, and how many each shares with the one before."""
    padded = np.append(text, np.zeros(depth, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    keys = np.zeros((len(seeds), -(-depth // 4) * 4), np.uint8)
    for at in range(0, len(seeds), STEP):
        keys[at : at + STEP, :depth] = windows[seeds[at : at + STEP]]
    rank, tied = np.zeros(len(seeds), np.int64), np.arange(len(seeds))
    for word in keys.view(">u4").T:
        # Four more characters part the seeds that are equal so far; a rank is the place of the first equal seed.
        code = rank[tied] << 32 | word[tied]
        order = np.argsort(code)
        tied, code = tied[order], code[order]
        place = np.arange(len(code))
        new = np.append(True, code[1:] != code[:-1])[: len(code)]
        group = np.append(True, code[1:] >> 32 != code[:-1] >> 32)[: len(code)]
        at = (code >> 32) + place - np.maximum.accumulate(np.where(group, place, 0))
        rank[tied] = np.maximum.accumulate(np.where(new, at, 0))
        alone = new & np.append(new[1:], True)[: len(code)]
        tied = tied[~alone]
        if not len(tied):
            break
    order = np.argsort(rank)
    seeds, keys = seeds[order], keys[order]
    shared = np.zeros(len(seeds), np.int64)
    for at in range(1, len(seeds), STEP):
        differs = keys[at : at + STEP] != keys[at - 1 : at - 1 + len(keys[at : at + STEP])]
        shared[at : at + STEP] = np.where(differs.any(1), differs.argmax(1), depth)
    return seeds, shared


def _range_minima(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Smallest of ``values`` from each begin up to its end; no range is empty."""
    levels = np.frexp(ends - begins)[1] - 1
    table = np.empty((int(levels.max(initial=0)) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half, n = 1 << (level - 1), len(values) - (1 << level) + 1
        np.minimum(table[level - 1, :n], table[level - 1, half : half + n], out=table[level, :n])
    return np.minimum(table[levels, begins], table[levels, ends - (1 << levels)])


def _sweep(text, rises, runs, characters: Iterable[int], wanted: bool, queue: SuffixQueue, seeds, depth: int) -> None:
    """Send the left neighbours of all suffixes, taken in order, into ``queue``."""
    # Shortest prefix shared since the last suffix that went to each character.
    lowest = np.full(256, -1, np.int16)
    for character in characters:
        last = None
        for source in (queue.batches(character), seeds(character)):
            first_of_source = True
            for all_suffixes, all_shared in source:
                for at in range(0, len(all_suffixes), STEP):
                    suffixes, shared = all_suffixes[at : at + STEP], all_shared[at : at + STEP].astype(np.int16)
                    if last is None:
                        shared[0] = 0
                    elif first_of_source:
                        shared[0] = min(runs[last], runs[suffixes[0]], depth)
                    first_of_source, last = False, suffixes[-1]
                    left = suffixes - 1
                    goes = np.flatnonzero((left >= 0) & (rises[left] == wanted))
                    target = text[left[goes]]
                    order = np.argsort(target, kind="stable")
                    goes, target = goes[order], target[order]
                    cuts = np.flatnonzero(np.diff(target, prepend=-1, append=256).astype(bool)) if len(goes) else np.zeros(1, int)
                    present, firsts, ends = target[cuts[:-1]], cuts[:-1], goes + 1
                    # Minimum over the suffixes passed since the one that went to the same character before.
                    begins = np.append(0, ends)[:-1]
                    begins[firsts] = 0
                    since = lowest[present]
                    rest = ends[cuts[1:] - 1]
                    more = rest < len(shared)
                    lowest = np.minimum(lowest, shared.min())
                    lowest[present] = depth
                    least = _range_minima(shared, np.append(begins, rest[more]), np.append(ends, np.full(more.sum(), len(shared))))
                    lowest[present[more]] = least[len(goes) :]
                    least = least[: len(goes)]
                    least[firsts] = np.minimum(least[firsts], since)
                    neighbours, least = left[goes], np.minimum(least + 1, depth)
                    for c, a, b in zip(present.tolist(), cuts.tolist(), cuts[1:].tolist()):
                        queue.add(c, (neighbours[a:b], least[a:b]))


def suffix_order(text: np.ndarray, depth: int, in_memory: int = IN_MEMORY) -> Iterator[Batch]:
    """Suffixes of ``text`` ordered by at least ``depth`` characters, in batches.

    ``text`` is an array of bytes that ends with its only smallest kind of
    character, 0.  Each suffix comes with the length of the prefix it shares with
    the one before, counted up to ``depth``.  The last suffix, a lone 0, is left out.
    """
    runs, rises = _runs_and_rises(text)
    starts = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if rises[0]:
        starts = np.append(0, starts)  # has no left neighbour, but keeps the order whole
    seeds, shared = _sorted_seeds(text, starts, depth)
    bounds = np.searchsorted(text[seeds], np.arange(257))
    with tempfile.TemporaryDirectory() as folder:
        falling_folder, rising_folder = (os.path.join(folder, name) for name in ("falling", "rising"))
        os.mkdir(falling_folder)
        os.mkdir(rising_folder)
        falling, rising = SuffixQueue(falling_folder, in_memory), SuffixQueue(rising_folder, in_memory)

        def sorted_seeds(c: int) -> Iterator[Batch]:
            if bounds[c] < bounds[c + 1]:
                yield seeds[bounds[c] : bounds[c + 1]], shared[bounds[c] : bounds[c + 1]]

        def falling_backwards(c: int) -> Iterator[Batch]:
            after = 0
            for suffixes, before in falling.batches(c, backwards=True):
                yield suffixes, np.append(after, before[:-1])
                after = before[-1]

        _sweep(text, rises, runs, range(256), False, falling, sorted_seeds, depth)
        _sweep(text, rises, runs, range(255, -1, -1), True, rising, falling_backwards, depth)
        for c in range(256):
            last = None
            for suffixes, before in falling.batches(c):
                yield suffixes, before
                last = suffixes[-1]
            after = None
            for suffixes, behind in rising.batches(c, backwards=True):
                before = np.append(0 if after is None else after, behind[:-1])
                if after is None and last is not None:
                    before[0] = min(runs[last], runs[suffixes[0]], depth)
                yield suffixes, before
                after = behind[-1]
