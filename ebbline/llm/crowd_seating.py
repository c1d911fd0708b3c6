"""Exact sampling of Chinese restaurant process table counts for large customer counts.

Used for dishes with too many customers to precompute the weights. With n customers, discount d,
new-table weight w and f(z) = 1 - (1 - z)^d, the weight S(n, k + 1) * w^k of k extra tables is
proportional to (w / d)^k / k! times the coefficient of z^(n - 1) in f(z)^k * (1 - z)^(d - 1).
Cauchy's integral formula gives that coefficient to floating-point precision, at a cost independent
of n. The weights are log-concave (Kurtz, 1972), so five of them define an envelope for rejection
sampling (Devroye, "A Simple Generator for Discrete Log-Concave Distributions").
"""

import math

import numpy as np

_BISECTIONS = 60

# In s = -log z, the contour leaves the saddle point at this angle, along which the integrand
# decreases monotonically.
_DIRECTION = np.exp(2j * np.pi / 3)

# Quadrature panel edges along the contour, in saddle widths, and Gauss-Legendre nodes per panel.
_PANEL_EDGES = np.array([0, *(2.0 ** np.arange(-2, 11))])
_PANEL_NODES = 24


class TableWeights:
    """Unnormalized distributions of the extra table count for dishes at one restaurant level.

    ``centre`` and ``spread`` estimate each distribution's mode and width, and only affect speed.
    """

    def __init__(
        self, customer_counts: np.ndarray, new_table_weight: np.ndarray, discount: float
    ):
        self._most, d = customer_counts - 1, discount
        saddle = _find_saddle_point(self._most, new_table_weight, d)
        one_minus_z = -np.expm1(-saddle)
        odds = 1 / np.expm1(saddle)
        log_f = _log_one_minus_exp(d * _log_one_minus_exp(-saddle + 0j)).real
        self._log_rate = np.log(new_table_weight / d) + log_f
        rate = np.exp(self._log_rate)
        mean_size = d * odds * one_minus_z**d / np.exp(log_f)
        variance = (
            rate * mean_size * (1 + (1 - d) * odds) + (1 - d) * odds / one_minus_z
        )
        conditional_variance = np.maximum(variance - rate * mean_size**2, 1)
        self.centre = np.clip(np.rint(rate), 0, self._most)
        self.spread = np.ceil(np.sqrt(rate * conditional_variance / variance)) + 1

        offsets, quadrature_weights = _path(conditional_variance**-0.5)
        log_one_minus_z = _log_one_minus_exp(-saddle[:, None] - offsets)
        self._per_table = _log_one_minus_exp(d * log_one_minus_z) - log_f[:, None]
        self._constant = self._most[:, None] * offsets + (d - 1) * (
            log_one_minus_z - np.log(one_minus_z)[:, None]
        )
        self._lengths = quadrature_weights * _DIRECTION

    def log_of(
        self, extra_tables: np.ndarray, dishes: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the log weight of ``extra_tables`` for each selected dish, up to a constant."""
        clipped = np.clip(extra_tables, 0, self._most[dishes])
        integrand = np.exp(
            self._constant[dishes] + clipped[:, None] * self._per_table[dishes]
        )
        coefficient = (integrand * self._lengths[dishes]).sum(axis=1).imag
        log_poisson = clipped * self._log_rate[dishes] - [
            math.lgamma(k + 1) for k in clipped
        ]
        in_support = (clipped == extra_tables) & (coefficient > 0)
        return log_poisson + np.log(
            coefficient, np.full(len(clipped), -np.inf), where=in_support
        )


def sample_extra_tables(weights: TableWeights, rng: np.random.Generator) -> np.ndarray:
    """Draw one extra table count per dish by rejection sampling.

    The envelope is flat around the centre and has geometric tails.
    """
    centre = weights.centre
    spread = weights.spread.copy()
    centre_log_weight = weights.log_of(centre)

    def get_log_ratios(distance: np.ndarray | int) -> np.ndarray:
        return (
            np.array([weights.log_of(centre + side * distance) for side in (-1, 1)])
            - centre_log_weight
        )

    while (
        is_narrow := (edge_log_ratios := get_log_ratios(spread)).max(axis=0) >= 0
    ).any():
        spread[is_narrow] *= 2
    log_peak = np.maximum(get_log_ratios(1).max(axis=0), 0) * (spread - 1)
    geometric_p = -np.expm1(edge_log_ratios / spread)
    cum_masses = np.cumsum(
        [*(np.exp(edge_log_ratios) / geometric_p), np.exp(log_peak) * (2 * spread - 1)],
        axis=0,
    )

    samples = np.zeros(len(centre), np.int64)
    pending = np.arange(len(centre))
    while n_pending := len(pending):
        region = (
            rng.random(n_pending) * cum_masses[-1, pending] >= cum_masses[:2, pending]
        ).sum(axis=0)
        side, is_flat, half_width = region % 2, region == 2, spread[pending]
        tail_offset = half_width + rng.geometric(geometric_p[side, pending]) - 1
        flat_offset = rng.integers(1 - half_width, half_width)
        proposals = centre[pending] + np.where(
            is_flat, flat_offset, (2 * side - 1) * tail_offset
        )
        log_envelope = np.where(
            is_flat,
            log_peak[pending],
            edge_log_ratios[side, pending] * tail_offset / half_width,
        )
        neg_log_acceptance = (
            centre_log_weight[pending]
            + log_envelope
            - weights.log_of(proposals, pending)
        )
        is_accepted = neg_log_acceptance <= rng.exponential(size=n_pending)
        samples[pending[is_accepted]], pending = (
            proposals[is_accepted],
            pending[~is_accepted],
        )
    return samples


def _find_saddle_point(
    other_customers: np.ndarray, new_table_weight: np.ndarray, discount: float
) -> np.ndarray:
    """Bisect for the s at which independently sized tables seat ``other_customers`` on average."""
    low = np.full(len(other_customers), -60.0)
    high = np.full(len(other_customers), 6.0)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        s = np.exp(mid)
        exceeds_target = (
            new_table_weight * (-np.expm1(-s)) ** discount + 1 - discount
        ) / np.expm1(s) > other_customers
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    return np.exp(low)


def _path(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the quadrature nodes and weights along each dish's contour.

    The contour runs from the saddle point to where it meets its complex conjugate.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_PANEL_NODES)
    edges = np.minimum(np.outer(widths, _PANEL_EDGES), np.pi / _DIRECTION.imag)
    half_widths = np.diff(edges)[..., None] / 2
    distances = edges[:, :-1, None] + half_widths * (nodes + 1)
    shape = len(widths), -1
    return distances.reshape(shape) * _DIRECTION, (half_widths * weights).reshape(shape)


def _log_one_minus_exp(x: np.ndarray) -> np.ndarray:
    """Compute log(1 - exp(x)) for complex x, preserving precision when exp(x) is near 0 or 1."""
    result = np.log(-np.expm1(x))
    is_small = x.real < -1
    neg_exp = -np.exp(x[is_small])
    result[is_small] = np.log1p(
        2 * neg_exp.real + np.abs(neg_exp) ** 2
    ) / 2 + 1j * np.angle(1 + neg_exp)
    return result
