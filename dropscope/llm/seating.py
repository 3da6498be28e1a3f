"""Seating of customers in the restaurants of a Pitman-Yor model."""

from __future__ import annotations

import numpy as np

from dropscope.llm.text import mix

STRENGTH = 5.0


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Seat the customers of each dish one after another; gives the number of tables.

    ``fresh`` is the weight of opening a table. ``seeds`` fix the outcome, so a task
    that runs again seats alike. From the 32nd customer on, groups of a sixteenth of
    those seated come in together and open the expected number of tables, rounded
    up or down at random.
    """
    tables = np.minimum(customers, 1).astype(float)
    live = np.flatnonzero(customers > 1)
    seeds, seated = seeds[live], 1
    while len(live):
        group = np.minimum(max(1, seated // 16), customers[live] - seated)
        seeds = mix(seeds + np.uint64(0x9E3779B97F4A7C15))
        chance = fresh[live] / (fresh[live] + np.maximum(seated - discount * tables[live], 1e-9))
        tables[live] += np.floor(group * chance + (seeds >> np.uint64(11)).astype(float) * 2.0 ** -53)
        seated += max(1, seated // 16)
        more = customers[live] > seated
        live, seeds = live[more], seeds[more]
    return tables
