"""Exact edit distance and locality-sensitive hashing for sequences of word keys."""

import numpy as np

from slowspot.llm.arrays import GOLDEN_RATIO_64, mix_keys

_SAMPLED_STEPS = 4
_SAMPLED_BITS = 12

_TRIALS = 1000
_MAX_WALKS = 4096


def cgk_signatures(windows: np.ndarray, walks: range) -> np.ndarray:
    """Compute a signature for each row of ``windows`` and each random walk.

    A walk is the embedding of Chakraborty, Goldenberg and Koucký (2016): it emits the current word,
    then advances or stays based on a random bit derived from the step and the word. After an edit,
    two walks diverge until they realign, so a small edit distance gives a small Hamming distance.
    The signature samples bits of the output at steps spread over the walk's expected length.
    """
    num_windows, length = windows.shape
    num_steps = 2 * length
    seeds = mix_keys(np.array(walks, np.uint64))
    multipliers = mix_keys(
        seeds + np.arange(num_steps, dtype=np.uint64)[:, None]
    ) | np.uint64(1)
    strata = np.arange(_SAMPLED_STEPS, dtype=np.uint64)[:, None]
    sampled_steps = (
        strata * num_steps + mix_keys(~seeds + strata) % num_steps
    ) // _SAMPLED_STEPS

    words = np.pad(windows, [(0, 0), (0, 1)]).ravel()
    ends = (np.arange(num_windows) * (length + 1) + length).astype(np.uint64)
    positions = np.tile(ends - length, (len(seeds), 1))
    bits = np.zeros(positions.shape, np.uint64)
    for step in range(num_steps):
        emitted = words.take(positions.view(np.int64))
        walk_idx = np.flatnonzero((sampled_steps == step).any(axis=0))
        bits[walk_idx] = bits[walk_idx] << _SAMPLED_BITS | emitted[walk_idx] % (
            1 << _SAMPLED_BITS
        )
        positions += emitted * multipliers[step, :, None] >> 63
        np.minimum(positions, ends, out=positions)
    return mix_keys((seeds + np.uint64(length))[:, None] * GOLDEN_RATIO_64 + bits).T


def walks_for_recall(length: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` for windows with ``edits`` edits.

    A window counts as found if it collides with its original in at least one walk. The estimate
    comes from a simulation on seeded random sequences, with random edit types and positions.
    """
    if edits == 0:
        return 1
    rng = np.random.default_rng([length, edits])
    originals, new_words = rng.integers(
        1, 2**63, (2, _TRIALS, length + edits), np.uint64
    )
    edited, columns = originals, np.arange(length + edits)
    for _ in range(edits):
        position = rng.integers(length, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, (_TRIALS, 1))
        source_idx = np.clip(columns + shift * (columns >= position), 0, columns[-1])
        edited = np.take_along_axis(edited, source_idx, axis=1)
        edited = np.where((columns == position) & (shift < 1), new_words, edited)

    found, num_walks = np.zeros(_TRIALS, bool), 0
    while found.mean() < recall:
        if num_walks >= _MAX_WALKS:
            raise ValueError(
                f"Recall {recall} is out of reach at {edits} edits in {length} words."
            )
        walks, missed = range(
            num_walks, num_walks + max(4, num_walks // 4)
        ), np.flatnonzero(~found)
        before, after = (
            cgk_signatures(windows[missed, :length], walks)
            for windows in (originals, edited)
        )
        found[missed], num_walks = (before == after).any(axis=1), walks.stop
    return num_walks


def find_closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` for the passage of ``text`` closest to ``pattern``."""
    edits, end = _find_closest_end(pattern, text)
    _, length = _find_closest_end(pattern[::-1], text[:end][::-1])
    return edits, end - length, end


def _find_closest_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return ``(edits, end)`` for the closest passage, breaking ties by earliest end.

    Uses the bit-parallel search of Myers (1999).
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    edits = len(pattern)
    best = edits, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        edits += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        best = min(best, (edits, end))
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return best
