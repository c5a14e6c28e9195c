"""Task-local suffix sorting by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from starsift.llm.batches import runs


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the rank of the suffix at each position, defined as the number of smaller suffixes.

    ``symbols`` holds concatenated sequences of non-negative integers, delimited by ``offsets``.
    A suffix stops at the end of its sequence, and equal suffixes share a rank. Each pass sorts
    only the suffixes that are still tied.
    """
    n_symbols = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n_symbols)
    counts = np.bincount(symbols)
    ranks = (np.cumsum(counts) - counts)[symbols]
    tied = np.flatnonzero(counts[symbols] > 1)
    depth = 1
    while len(tied):
        next_ranks = (ranks.take(tied + depth, mode="clip") + 1) * (
            suffix_lengths[tied] > depth
        )
        keys = ranks[tied] << 32 | next_ranks
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old_ranks, (starts, lengths) = keys >> 32, runs(keys)
        ranks[tied] = (
            old_ranks + np.repeat(starts, lengths) - np.repeat(*runs(old_ranks))
        )
        depth *= 2
        tied = tied[np.repeat(lengths > 1, lengths)]
        tied = tied[suffix_lengths[tied] >= depth]
    return ranks
