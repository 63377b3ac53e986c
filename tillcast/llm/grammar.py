"""Re-Pair grammar compression for id sequences (Larsson and Moffat, 1999).

The classic algorithm replaces one pair at a time. Here each round replaces all frequent pairs at
once. When two occurrences overlap, the more frequent pair takes precedence, as in the original.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillcast.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    dense_ids,
    run_start_mask,
)

# A rule stores two symbols and a length, so it needs at least four uses to save space.
MIN_PAIR_FREQUENCY = 4
# Stop once a round shortens the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed ``sequence``.

    Symbol ``s`` is either the terminal ``alphabet[s]`` or the pair ``rules[s - len(alphabet)]``.
    ``lengths`` holds the number of ids each rule expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def _borders(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths[self.sequence])

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, expanding only the symbols that cover them."""
        first = np.searchsorted(self._borders, start, "right") - 1
        last = np.searchsorted(self._borders, end)
        base_offset = self._borders[first]
        # Write each symbol at the start offset of its expansion until only terminals remain.
        symbols = np.empty(self._borders[last] - base_offset, np.int64)
        positions = self._borders[first:last] - base_offset
        pending = self.sequence[first:last]
        left, right = self.rules.T.astype(np.int64)
        while len(positions):
            symbols[positions] = pending
            nonterminals = np.flatnonzero(pending >= len(self.alphabet))
            positions = positions[nonterminals]
            rule = pending[nonterminals].astype(np.int64) - len(self.alphabet)
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left[rule]]]
            )
            pending = np.concatenate([left[rule], right[rule]])
        return self.alphabet[symbols[start - base_offset : end - base_offset]]


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of ids into a Re-Pair grammar."""
    sequence = dense_ids(ids)
    alphabet = np.zeros(sequence.max(initial=-1) + 1, ids.dtype)
    alphabet[sequence] = ids
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(alphabet), np.int64)
    while len(sequence) > 1:
        positions, pairs = _find_replacement_positions(sequence)
        new_rules = np.empty((pairs.max(initial=-1) + 1, 2), np.int64)
        new_rules[pairs, 0], new_rules[pairs, 1] = (
            sequence[positions],
            sequence[positions + 1],
        )
        sequence[positions] = len(lengths) + pairs
        sequence = np.delete(sequence, positions + 1)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if len(positions) < MIN_GAIN * len(sequence):
            break
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _find_replacement_positions(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and zero-based ids of non-overlapping frequent pairs."""
    pairs, counts = _count_pairs(sequence)
    # Break ties by hash; first-appearance order would shrink a repeated span by one pair per round.
    rank = counts << 32 | pairs
    is_candidate = rank >= MIN_PAIR_FREQUENCY << 32
    is_candidate[1:] &= rank[1:] >= rank[:-1]
    is_candidate[:-1] &= rank[:-1] >= rank[1:]
    starts = np.flatnonzero(is_candidate)
    # Candidates overlap only within a run of the same symbol, so keep every other one there.
    run_start = np.maximum.accumulate(
        starts * run_start_mask(starts - np.arange(len(starts)))
    )
    starts = starts[(starts - run_start) & 1 == 0]
    selected_pairs = pairs[starts]
    is_frequent = np.bincount(selected_pairs)[selected_pairs] >= MIN_PAIR_FREQUENCY
    return starts[is_frequent], dense_ids(selected_pairs[is_frequent])


def _count_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash table slot and frequency of the pair at each position.

    On a hash collision, only one pair is counted. The others get a count of 0 and are deferred to
    the next round, which hashes differently.
    """
    bits = len(sequence).bit_length()
    keys = sequence[:-1] * (sequence.max() + 1) + sequence[1:]
    slots = (keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - bits).view(np.int64)
    hash_table = np.empty(1 << bits, np.int64)
    hash_table[slots] = keys
    is_counted = hash_table[slots] == keys
    return slots, np.bincount(slots[is_counted])[slots] * is_counted
