"""SetSketch (Ertl, VLDB 2021): MinHash registers that store each minimum quantized on a log scale.

Each element generates an exponentially distributed value per register. A register stores the minimum as
``floor(1 - log_base(value))``. Sketches are merged by element-wise maximum. With a base near 1, the register
collision probability approximates the Jaccard similarity, so sketches can be used for LSH banding.
"""

import math

import numpy as np

from tillhouse.llm.linking import SKETCH_DTYPE
from tillhouse.llm.words import GOLDEN_GAMMA, mix64

# With these parameters, 16-bit registers support cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0


def build_set_sketch(elements: np.ndarray, n_registers: int) -> np.ndarray:
    """Build a SetSketch from 64-bit hashes. Empty input returns all zeros.

    Each element seeds a Poisson process whose arrival times are assigned to random registers. Arrival
    times only increase, so an element can be dropped once it exceeds the largest register minimum. Large
    sets therefore need about one draw per element instead of one per element and register.
    """
    minima = np.full(n_registers, np.inf)
    last_arrivals = np.zeros(len(elements))
    n_drawn = 0
    target_draws = n_registers * (math.log(n_registers) + 1)
    while len(elements):
        n_steps = max(math.ceil(target_draws / len(elements)), n_drawn // 2)
        counters = (
            np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        random_u64 = mix64(counters[:, None] + elements)
        random_u32 = random_u64.view(np.uint32)
        register_indices = (random_u32[:, ::2].astype(np.int64) * n_registers) >> 32
        arrivals = -np.log((random_u32[:, 1::2] + 0.5) * 2.0**-32)
        arrivals[0] += last_arrivals
        arrivals = arrivals.cumsum(axis=0)
        np.minimum.at(minima, register_indices.ravel(), arrivals.ravel())
        is_active = arrivals[-1] < minima.max()
        elements = elements[is_active]
        last_arrivals = arrivals[-1, is_active]
        n_drawn = n_drawn + n_steps
        target_draws = 4 * n_registers
    register_values = np.floor(
        1 - np.log(minima / (RATE * n_registers)) / math.log(BASE)
    )
    return register_values.clip(0, np.iinfo(SKETCH_DTYPE).max).astype(SKETCH_DTYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


def joint_estimate(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood estimate of Jaccard similarity for each row-wise pair of sketches.

    Let ``u`` and ``v`` be the set sizes as fractions of their sum. A register is greater on the left with
    probability ``u - vJ``, greater on the right with ``v - uJ`` and equal with ``J``, up to terms in
    ``BASE - 1``. The likelihood of the three counts is maximized at the smaller root of a quadratic. Using the
    set sizes and the sign of each difference makes this more accurate than the fraction of equal registers.
    """
    n_greater = (left > right).sum(axis=1, dtype=np.int32)
    n_less = (left < right).sum(axis=1, dtype=np.int32)
    n_registers = left.shape[1]
    u = left_sizes / (left_sizes + right_sizes)
    v = 1 - u
    a = u * u * (n_registers - n_greater)
    b = v * v * (n_registers - n_less)
    return (a + b - np.sqrt((a - b) ** 2 + 4 * n_greater * n_less * (u * v) ** 2)) / (
        2 * n_registers * u * v
    )
