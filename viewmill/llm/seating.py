"""Gibbs sampling of seating arrangements in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating only through the table count of each dish. With discount ``d`` and
strength ``s``, the probability of ``t`` tables for each dish with ``c`` customers is proportional to

    (s + d)(s + 2d)...(s + (T - 1)d)  times the product over dishes of  S(c, t) * parent(dish) ** t,

where ``T`` is the sum of all ``t`` and ``S`` is a generalized Stirling number that counts seatings
(Teh, ACL 2006). Only the first factor couples the dishes, and it can be written as the integral of
``x ** T`` under a gamma density. Given this auxiliary variable ``x`` (see `draw_openness`), dishes
are conditionally independent, so even a single restaurant can be partitioned across many tasks.
"""

from dataclasses import dataclass

import numpy as np

from viewmill.llm.arrays import sort_rows

# Dishes with more customers use a binomial approximation that matches the exact mean and variance.
EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie in (0, 1), and the strength must be positive"
            )

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over existing and new tables."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_openness(
        self, total_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable (new-table weight) given its table count."""
        return rng.gamma(self.strength / self.discount + total_tables, self.discount)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts per dish, with ``weights`` = auxiliary variable * parent probability."""
        tables = np.minimum(customers, 1)
        weights = np.maximum(weights, 1e-30, dtype=float)
        log_stirling = self.log_seatings(EXACT_CUSTOMERS)
        uniforms = rng.random(len(customers))
        order, is_run_start = sort_rows([np.minimum(customers, EXACT_CUSTOMERS + 1)])
        for dishes in np.split(order, np.flatnonzero(is_run_start))[1:]:
            num_customers = customers[dishes[0]]
            if num_customers > EXACT_CUSTOMERS:
                tables[dishes] = self._draw_many(
                    customers[dishes], weights[dishes], rng
                )
            elif num_customers > 1:
                support = np.arange(1, num_customers + 1)[:, None]
                logits = log_stirling[num_customers, support] + support * np.log(
                    weights[dishes]
                )
                cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
                tables[dishes] += np.count_nonzero(
                    cum_weights < uniforms[dishes] * cum_weights[-1], axis=0
                )
        return tables

    def log_seatings(self, max_customers: int) -> np.ndarray:
        """Tabulate ``log S(c, t)`` by recurrence: each new customer opens a table or joins one."""
        log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
        tables = np.arange(1, max_customers + 1)
        log_stirling[1, 1] = 0
        for c in range(1, max_customers):
            log_join_weight = np.log(np.maximum(c - self.discount * tables, 1e-300))
            log_stirling[c + 1, 1:] = np.logaddexp(
                log_stirling[c, :-1], log_stirling[c, 1:] + log_join_weight
            )
        return log_stirling

    def _draw_many(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a binomial with moments from the saddle point of the generating function of ``S``."""
        discount = self.discount
        other_customers = customers - 1

        def customers_at_extra_tables(odds: np.ndarray) -> np.ndarray:
            return weights * odds * (1 + odds) ** -discount

        log_odds = np.zeros(len(other_customers))
        for step in 32 * 0.5 ** np.arange(40):
            odds = np.exp(log_odds)
            below_target = (1 - discount) * odds + customers_at_extra_tables(
                odds
            ) < other_customers
            log_odds += np.where(below_target, step, -step)
        num_seated = customers_at_extra_tables(odds)
        variance = (1 - discount) * odds * (1 + odds) + num_seated * (
            1 + (1 - discount) * odds
        )
        mean = -np.expm1(-discount * np.log1p(odds)) * weights / discount
        trials = np.clip(
            np.round(variance * (mean / num_seated) ** 2), 1, other_customers
        )
        return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
