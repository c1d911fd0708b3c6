"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend only on the table count per dish, so individual assignments are not stored
(Gasthaus and Teh, "Improvements to the Sequence Memoizer", 2010). Given one auxiliary gamma
variable per restaurant and its parent's distribution, dishes are independent, and each table count
is resampled in one step. The probability of t tables is proportional to
S(customers, t) * new_table_weight**t, where S is the generalised Stirling number.
"""

from dataclasses import dataclass

import numpy as np

from ebbline.llm.crowd_seating import TableWeights, sample_extra_tables

# Up to this many customers, computing S by recurrence is cheaper than integration. Both are exact.
_TABULATED_CUSTOMERS = 512

# Integrating this many dishes per batch uses a few megabytes of memory.
_LARGE_COUNT_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def own_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the weight of assigning a new customer to a dish's existing tables."""
        return customers - self.discount * tables

    def parent_mass(self, total_tables: np.ndarray) -> np.ndarray:
        """Return the weight of opening a new table, whose dish is drawn from the parent."""
        return self.strength + self.discount * total_tables

    def draw_parent_mass(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable, whose mean is its ``parent_mass``."""
        return rng.gamma(self.strength / self.discount + total_tables, self.discount)

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts based on their asymptotic power law."""
        return np.floor(customers**self.discount).astype(np.int64)

    def draw_tables(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample the table count of each dish."""
        new_table_weight = np.maximum(
            new_table_weight.astype(np.float64), np.finfo(np.float64).tiny
        )
        tables = np.minimum(customers, 1).astype(np.int64)
        sizes = np.minimum(customers, _TABULATED_CUSTOMERS + 1).astype(np.int16)
        by_size = np.split(
            np.argsort(sizes, kind="stable"), np.cumsum(np.bincount(sizes))[:-1]
        )
        log_stirling = np.zeros(1)
        for size, dishes in enumerate(by_size[2 : _TABULATED_CUSTOMERS + 1], start=2):
            log_existing = log_stirling + np.log(
                size - 1 - self.discount * np.arange(1, size)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
            )
            log_odds = log_stirling[:, None] + np.outer(
                np.arange(size), np.log(new_table_weight[dishes])
            )
            tables[dishes] = 1 + np.argmax(
                log_odds + rng.gumbel(size=log_odds.shape), axis=0
            )
        high_count_dishes = np.flatnonzero(customers > _TABULATED_CUSTOMERS)
        for start in range(0, len(high_count_dishes), _LARGE_COUNT_BATCH_SIZE):
            dishes = high_count_dishes[start : start + _LARGE_COUNT_BATCH_SIZE]
            weights = TableWeights(
                customers[dishes].astype(float), new_table_weight[dishes], self.discount
            )
            tables[dishes] = 1 + sample_extra_tables(weights, rng)
        return tables
