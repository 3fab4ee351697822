"""Improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity: the sum of element-wise minimum weights divided by the sum of element-wise maximums.
"""

import numpy as np

from slowspot.llm.arrays import GOLDEN_RATIO_64, mix_keys

_KEY_BATCH_SIZE = 128


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw samples from a non-empty set, each a hash of the chosen key and its quantized weight."""
    seeds = mix_keys(np.arange(3 * num_samples, dtype=np.uint64))
    columns = np.arange(num_samples)
    min_cost = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.uint64)
    log_weights = np.log(weights, dtype=np.float32)
    for start in range(0, len(keys), _KEY_BATCH_SIZE):
        batch = slice(start, start + _KEY_BATCH_SIZE)
        rate, scale, offset = _draw_variates(keys[batch], seeds, num_samples)
        level = np.floor(log_weights[batch, None] / rate + offset)
        cost = np.log(scale) - rate * (level - offset + 1)
        min_indices = cost.argmin(axis=0)
        levels = level[min_indices, columns].astype(np.int64).view(np.uint64)
        is_new_min = cost[min_indices, columns] < min_cost
        min_cost[is_new_min] = cost[min_indices, columns][is_new_min]
        samples[is_new_min] = (keys[batch][min_indices] + levels * GOLDEN_RATIO_64)[
            is_new_min
        ]
    return mix_keys(samples)


def _draw_variates(
    keys: np.ndarray, seeds: np.ndarray, num_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw two Gamma(2, 1) variates and one uniform variate, deterministic per key and sample."""
    bits = mix_keys(keys[:, None] ^ seeds).view(np.uint32)[:, : 5 * num_samples] >> 9
    uniform = (bits.view(np.int32).astype(np.float32) + 0.5) * np.float32(2**-23)
    u1, u2, u3, u4, offset = uniform.reshape(len(keys), 5, num_samples).swapaxes(0, 1)
    return -np.log(u1 * u2), -np.log(u3 * u4), offset
