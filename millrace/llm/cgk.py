"""A locality-sensitive hashing (LSH) index for approximate matches of short texts in long ones.

The CGK embedding (Chakraborty et al., 2016) is a random walk over a sequence. Each step emits the
current word, and a random bit, determined by the step and that word, decides whether to advance.
Walks over two similar sequences tend to resynchronize, so a small edit distance becomes a small
Hamming distance. Each LSH repetition samples a few steps of one embedding as a hash key. Windows
that share a key with an item are then verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import fold, mix64

# Steps sampled per hash key, one from each consecutive stratum of the embedding.
_SAMPLED_STEPS = 4
_STRATUM_STEPS = 6
_TRIALS = 2000
_MAX_REPETITIONS = 1000
_HASH_BATCH_WORDS = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15
# Kana and Han are written without spaces, so each such character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class Match(NamedTuple):
    """A match of an item in a text, both by index. The span is half-open, in code points."""

    text: int
    item: int
    start: int
    end: int
    edits: int


class Sequences:
    """Concatenated sequences of word hashes; sequence i is ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.words = np.append(words, np.uint64(0))
        self.bounds = bounds
        self.coin_numbers = self.words.astype(np.uint8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.words[self.bounds[index] : self.bounds[index + 1]]


class Words(Sequences):
    """A batch of texts tokenized into word hashes, with the character offsets of each word."""

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        codes = fold(f" {' '.join(texts)} ", alphabet)
        in_word = codes != 0
        joinable = in_word & (
            (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(joinable[:-1] & joinable[1:])
        self._starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self._ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        hashes = np.empty(len(self._starts), np.uint64)
        for offset in range(0, len(hashes), _HASH_BATCH_WORDS):
            batch = slice(offset, offset + _HASH_BATCH_WORDS)
            starts = self._starts[batch]
            hashes[batch] = _hash_words(
                codes[starts[0] : self._ends[batch][-1]], starts - starts[0]
            )
        super().__init__(hashes, np.searchsorted(self._starts, self._text_starts))

    def span(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        """Return the character span of the words ``start:stop`` within their text."""
        text_offset = self._text_starts[text_idx]
        return int(self._starts[start] - text_offset), int(
            self._ends[stop - 1] - text_offset
        )


class Repetition:
    """One LSH table: a random embedding, its sampled steps, and the items sorted by hash key."""

    def __init__(self, items: Sequences, steps: np.ndarray, rng: np.random.Generator):
        self._steps = steps
        self._coins = rng.integers(0, 2, (steps[-1], 256), np.uint8)
        self._shift = 64 - min(18, len(items).bit_length() + 7)
        anchors = self._walk(items, items.bounds[:-1], 0, steps[0])
        positions = anchors
        keys = [items.words.take(anchors, mode="clip")]
        for start, end in zip(steps, steps[1:]):
            positions = self._walk(items, positions, start, end)
            keys.append(
                _extend_hashes(keys[-1], items.words.take(positions, mode="clip"))
            )
        # Items whose walk ends before the last sampled step are not indexed in this table.
        indexed = np.flatnonzero(positions < items.bounds[1:])
        self.items = indexed[np.argsort(keys[-1][indexed])]
        self._keys = keys[-1][self.items]
        self._leads = (anchors - items.bounds[:-1])[self.items]
        self._sieves = np.zeros((len(steps), 1 << (64 - self._shift)), bool)
        for prefix_filter, prefix_keys in zip(self._sieves, keys):
            prefix_filter[prefix_keys[indexed] >> self._shift] = True

    def collisions(self, texts: Sequences) -> np.ndarray:
        """Return (text, item, start word) index rows for windows that share a key with an item.

        A window starts at every word. Its key depends only on the walk's position at the first
        sampled step, so resuming the walk at that step from every word covers all windows. A walk
        is pruned as soon as its key prefix matches no item.
        """
        anchors = self._passing(0, texts.words[:-1])
        positions, keys = anchors, texts.words[anchors]
        for sample_idx, (start, end) in enumerate(zip(self._steps, self._steps[1:]), 1):
            positions = self._walk(texts, positions, start, end)
            keys = _extend_hashes(keys, texts.words.take(positions, mode="clip"))
            active = self._passing(sample_idx, keys)
            anchors, positions, keys = anchors[active], positions[active], keys[active]
        text_idx = np.searchsorted(texts.bounds, anchors, "right") - 1
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        counts = np.where(positions < texts.bounds[text_idx + 1], high - low, 0)
        walks = np.repeat(np.arange(len(keys)), counts)
        hits = np.arange(len(walks)) + np.repeat(
            low - np.cumsum(counts) + counts, counts
        )
        return np.stack(
            [text_idx[walks], self.items[hits], anchors[walks] - self._leads[hits]], 1
        )

    def _walk(
        self, seqs: Sequences, positions: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        positions = positions.copy()
        for step_bits in self._coins[start:end]:
            positions += step_bits.take(
                seqs.coin_numbers.take(positions, mode="clip"), mode="clip"
            )
        return positions

    def _passing(self, sample_idx: int, keys: np.ndarray) -> np.ndarray:
        buckets = (keys >> self._shift).view(np.int64)
        return np.flatnonzero(self._sieves[sample_idx].take(buckets, mode="clip"))


class EditIndex:
    """An LSH index with enough repetitions to reach ``recall`` at the maximum edit distance.

    Recall is estimated at build time on copies of the items with the maximum number of edits.
    Every item is indexed in at least one repetition, so exact matches are always found.
    """

    def __init__(
        self,
        texts: Sequence[str],
        alphabet: np.ndarray,
        edit_rate: float,
        recall: float,
        seed: int,
    ):
        self._alphabet = alphabet
        self._items = Words(texts, alphabet)
        self._lengths = np.diff(self._items.bounds)
        self._allowed = (self._lengths * edit_rate + 1e-9).astype(int)
        self.repetitions: list[Repetition] = []
        if self._lengths.any():
            self._repeat_until(recall, np.random.default_rng(seed))

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield the closest match for an item in each region of overlapping candidate windows."""
        if not self.repetitions:
            return
        words = Words(texts, self._alphabet)
        windows = np.vstack(
            [repetition.collisions(words) for repetition in self.repetitions]
        )
        text, item, start = np.unique(windows, axis=0).T
        # Insertions and deletions shift either end of a match by at most the allowed edit count.
        padding = 2 * self._allowed[item]
        lows = np.maximum(start - padding, words.bounds[text])
        highs = np.minimum(
            start + self._lengths[item] + padding, words.bounds[text + 1]
        )
        is_boundary = np.ones(len(start) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(text) != 0) | (np.diff(item) != 0) | (lows[1:] >= highs[:-1])
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        regions = np.stack(
            [text[is_first], item[is_first], lows[is_first], highs[is_last]], 1
        )
        for text, item, low, high in regions.tolist():
            match = find_closest_match(
                self._items[item], words.words[low:high], self._allowed[item]
            )
            if match:
                edits, start, stop = match
                yield Match(
                    text, item, *words.span(text, low + start, low + stop), edits
                )

    def _repeat_until(self, recall: float, rng: np.random.Generator) -> None:
        originals = rng.choice(np.flatnonzero(self._lengths), _TRIALS)
        copies = [
            _apply_random_edits(self._items[item], self._allowed[item], rng)
            for item in originals
        ]
        trials = Sequences(np.concatenate(copies), np.cumsum([0, *map(len, copies)]))
        # A margin of two standard errors keeps the true recall, not just the estimate, on target.
        max_misses = (
            _TRIALS * (1 - recall) - 2 * (_TRIALS * recall * (1 - recall)) ** 0.5
        )
        missed = np.ones(_TRIALS, bool)
        unindexed = self._lengths > 0
        while unindexed.any() or missed.sum() > max(0, max_misses):
            if len(self.repetitions) == _MAX_REPETITIONS:
                raise ValueError(
                    f"a recall of {recall} is out of reach at this edit rate"
                )
            target = rng.choice(
                np.flatnonzero(unindexed) if unindexed.any() else originals[missed]
            )
            steps = _sample_steps(self._lengths[target], rng)
            repetition = Repetition(self._items, steps, rng)
            trial, item, _ = repetition.collisions(trials).T
            missed[trial[item == originals[trial]]] = False
            unindexed[repetition.items] = False
            self.repetitions.append(repetition)


def find_closest_match(
    item: np.ndarray, region: np.ndarray, max_edits: int
) -> tuple[int, ...] | None:
    """Return (edit distance, start, stop) for the slice of ``region`` closest to ``item``.

    Returns None if the distance exceeds ``max_edits``. Ties go to the earliest match.
    """
    region_words = set(region.tolist())
    if sum(word not in region_words for word in item.tolist()) > max_edits:
        return None
    # Each DP cell packs the edit distance (high 32 bits) and the alignment start (low 32 bits).
    edit_cost = 1 << 32
    row = np.arange(len(region) + 1)
    insertion_costs = row * edit_cost
    for word in item:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + (region != word) * edit_cost)
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    stop = int(row.argmin())
    edits, start = divmod(int(row[stop]), edit_cost)
    return (edits, start, stop) if edits <= max_edits else None


def _hash_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word. Separators are zero and don't affect the hash."""
    powers = np.full(len(codes), _MULTIPLIER, np.uint64).cumprod()
    sums = np.add.reduceat(codes * powers, starts)
    return mix64(
        sums * powers[-1 - starts] * np.uint64(pow(_MULTIPLIER, -len(codes), 1 << 64))
    )


def _extend_hashes(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return keys * np.uint64(_MULTIPLIER) + words


def _sample_steps(num_words: int, rng: np.random.Generator) -> np.ndarray:
    """Sample ascending steps from an embedding of ``num_words`` words, at two steps per word."""
    num_steps = 2 * num_words - 1
    stratum_size = min(_STRATUM_STEPS, num_steps / _SAMPLED_STEPS)
    offset = rng.uniform(0, num_steps - stratum_size * _SAMPLED_STEPS)
    # Avoid the stratum edges so that adjacent samples don't land on the same word.
    jitter = rng.uniform(0.25, 0.75, _SAMPLED_STEPS)
    return (offset + stratum_size * (np.arange(_SAMPLED_STEPS) + jitter)).astype(int)


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with scattered or contiguous word deletions, substitutions and insertions."""
    if rng.random() < 0.75:
        positions = rng.choice(len(item), num_edits, replace=False)
    else:
        positions = rng.integers(len(item) - num_edits + 1) + np.arange(num_edits)
    words = item.tolist()
    for pos in sorted(positions, reverse=True):
        new_word = int(rng.integers(1 << 63))
        words[pos : pos + 1] = ([], [new_word], [new_word, words[pos]])[rng.integers(3)]
    return np.array(words, np.uint64)
