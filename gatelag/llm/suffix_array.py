"""Word-level suffix array over one corpus shard, with vectorized phrase search."""

import numpy as np

from gatelag.llm.arrays import GOLDEN_GAMMA, find_runs, mix64

_MAX_SEQUENTIAL_COMPARE_WORDS = 16


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``tokens`` must be non-negative.

    Uses prefix doubling: each iteration doubles the compared prefix length and re-sorts only the tied suffixes.
    """
    n_tokens = len(tokens)
    order = np.arange(n_tokens)
    tied_indices = np.arange(n_tokens)
    ranks = np.append(tokens.astype(np.int64) + 1, 0)
    base = max(n_tokens, ranks.max()) + 1
    prefix_length = 1
    while len(tied_indices):
        suffixes = order[tied_indices]
        keys = (
            ranks[suffixes] * base
            + ranks[np.minimum(suffixes + prefix_length, n_tokens)]
        )
        key_order = np.argsort(keys)
        order[tied_indices] = suffixes = suffixes[key_order]
        run_starts, run_lengths = find_runs(keys[key_order])
        ranks[suffixes] = np.repeat(tied_indices[run_starts] + 1, run_lengths)
        tied_indices = tied_indices[np.repeat(run_lengths > 1, run_lengths)]
        prefix_length *= 2
    return order


class SuffixArray:
    """Suffix array of ``corpus`` that supports binary search for phrases from ``queries``.

    Both are arrays of non-negative word ids. The corpus must end with a sentinel id that occurs in no query. A phrase
    is specified by its start offset in ``queries`` and its length.
    """

    def __init__(self, corpus: np.ndarray, queries: np.ndarray):
        self.suffixes = sort_suffixes(corpus)
        self._tokens = np.concatenate([corpus, queries, [0]])
        self._powers = np.cumprod(np.full(len(self._tokens), GOLDEN_GAMMA))
        self._prefix_hashes = np.append(
            np.uint64(0), np.cumsum(mix64(self._tokens) * self._powers)
        )

    def longest_matches(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each phrase's longest prefix found in the corpus, and one position where it occurs."""
        insertion_points = self._bisect(starts, lengths, after_equals=False)
        neighbours = self.suffixes[
            np.clip([insertion_points - 1, insertion_points], 0, len(self.suffixes) - 1)
        ]
        left_lcp, right_lcp = (
            self.common_lengths(positions, starts, lengths) for positions in neighbours
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, *neighbours
        )

    def occurrences(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each phrase's first match in ``suffixes``, and its number of matches."""
        lower_bounds = self._bisect(starts, lengths, after_equals=False)
        return (
            lower_bounds,
            self._bisect(starts, lengths, after_equals=True) - lower_bounds,
        )

    def common_lengths(
        self, positions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each phrase and the corpus suffix at its position.

        The first few words are compared directly. Longer matches use binary search over 64-bit rolling hashes, so
        the cost is logarithmic in the length of a long or repetitive phrase.
        """
        starts = starts + len(self.suffixes)
        lcp = np.zeros(len(positions), dtype=np.int64)
        active_pairs = np.flatnonzero(lengths > 0)
        for step in range(_MAX_SEQUENTIAL_COMPARE_WORDS):
            is_match = (
                self._tokens[positions[active_pairs] + step]
                == self._tokens[starts[active_pairs] + step]
            )
            active_pairs = active_pairs[is_match]
            lcp[active_pairs] += 1
            active_pairs = active_pairs[lengths[active_pairs] > step + 1]
            if not len(active_pairs):
                return lcp

        corpus_starts = positions[active_pairs]
        query_starts = starts[active_pairs]
        low = lcp[active_pairs]
        high = np.minimum(lengths[active_pairs], len(self.suffixes) - corpus_starts)
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = (
                self._hash(corpus_starts, middle) * self._powers[query_starts]
                == self._hash(query_starts, middle) * self._powers[corpus_starts]
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        lcp[active_pairs] = low
        return lcp

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._prefix_hashes[starts + lengths] - self._prefix_hashes[starts]

    def _bisect(
        self, starts: np.ndarray, lengths: np.ndarray, after_equals: bool
    ) -> np.ndarray:
        """Return each phrase's insertion point: before the suffixes it prefixes, or after them if ``after_equals``."""
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.full(len(starts), len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            position = self.suffixes[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self.common_lengths(position, start, length)
            is_smaller = (
                self._tokens[position + lcp]
                < self._tokens[len(self.suffixes) + start + lcp]
            )
            go_right = np.where(lcp == length, after_equals, is_smaller)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        return low
