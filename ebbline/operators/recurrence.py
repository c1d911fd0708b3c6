"""Solve ``value = 1 + sum(weight * value of a linked page)`` over the page graph.

PageRank and expected remaining session length both have this form. The solver is restarted GMRES
(Saad and Schultz, 1986), which unlike fixed-point iteration is not slowed by nearly closed cycles.
Vectors are DataFrame columns, and a matrix-vector product is a join to the edges followed by a sum.
Only inner products are collected to the driver, so the same code handles graphs of any size.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    sqrt,
    zeroifnull,
)

from ebbline.errors import ConvergenceError
from ebbline.operators.skew import (
    find_heavy_keys,
    fits_broadcast,
    lookup,
    salted_join_with_heavy_keys,
)
from ebbline.sources.workspace import materialize, temporary_folder

# The inverse of the matrix is non-negative, so this also bounds each value's relative error.
_TOLERANCE = 1e-10

# Relative tolerance for floating-point error in the residual of a large value.
_ROUNDING_TOLERANCE = 1e-13

# Restart after this many basis vectors, or once the residual is reduced by this factor.
_RESTART_STEPS = 40
_CYCLE_RESIDUAL_REDUCTION = 1e-13

# Below this relative squared norm, a product's component orthogonal to the basis is rounding error.
_BREAKDOWN_TOLERANCE = 1e-12


def solve_recurrence(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Solve the recurrence for one or more independent graphs and add ``value`` to each page.

    ``pages`` has ``graph`` and ``page_code``. Each row of ``links`` adds ``weight`` times the value
    of ``linked_page`` to the value of ``page_code``. Weights must be non-negative and
    substochastic, as they are with damping or exits.
    """
    nodes = materialize(
        pages.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    system = _LinearSystem(nodes, links)
    values = nodes.select("node", lit(0.0).alias("value"))
    previous_norm = np.inf
    while True:
        evaluated = materialize(system.with_product(values, col("value")), "values")
        residual = 1 - col("product")
        is_unconverged = F.abs(residual) > _TOLERANCE + _ROUNDING_TOLERANCE * F.abs(
            "value"
        )
        num_unconverged, norm = evaluated.agg(
            count_if(is_unconverged), sqrt(F.sum(residual**2))
        ).first()
        if not num_unconverged:
            return nodes.join(evaluated.select("node", "value"), "node").drop("node")
        if not norm < previous_norm:
            raise ConvergenceError(
                f"the residual of the page values is stuck at {norm:.3g}"
            )
        initial_state = evaluated.select(
            "node", "value", array(residual / norm).alias("basis")
        )
        values = _run_gmres_cycle(system, initial_state, norm)
        previous_norm = norm


class _LinearSystem:
    """The system matrix ``I - W``, where ``W`` holds the link weights."""

    def __init__(self, nodes: DataFrame, links: DataFrame):
        node_ids = nodes.select("graph", "page_code", "node")
        linked_node_ids = node_ids.toDF("graph", "linked_page", "linked_node")
        links = lookup(
            links, node_ids, ["graph", "page_code"], "inner", spread_by="linked_page"
        )
        links = lookup(
            links, linked_node_ids, ["graph", "linked_page"], "inner", spread_by="node"
        )
        self._edges = materialize(
            links.select("node", "linked_node", "weight"), "edges"
        )
        self._vectors_are_small = fits_broadcast(
            nodes.select("node", lit(0.0).alias("entry"))
        )
        self._heavy = None
        if not self._vectors_are_small:
            self._heavy = find_heavy_keys(self._edges, ["linked_node"])

    def with_product(self, df: DataFrame, vector: Column) -> DataFrame:
        """Add the matrix-vector ``product`` column, given one ``vector`` entry per node."""
        entries = df.select(col("node").alias("linked_node"), vector.alias("entry"))
        if self._vectors_are_small:
            entries = broadcast(entries)
        weighted = salted_join_with_heavy_keys(
            self._edges, entries, ["linked_node"], "inner", "node", self._heavy
        )
        flows = weighted.groupBy("node").agg(
            F.sum(col("weight") * col("entry")).alias("flow")
        )
        product = vector - zeroifnull("flow")
        return (
            df.join(flows, "node", "left").withColumn("product", product).drop("flow")
        )


def _run_gmres_cycle(
    system: _LinearSystem, state: DataFrame, residual_norm: float
) -> DataFrame:
    """Update the values with the combination of Krylov vectors that minimises the residual."""
    product, basis = col("product"), col("basis")
    hessenberg = np.zeros((_RESTART_STEPS + 1, _RESTART_STEPS))
    with temporary_folder(state.sparkSession, "krylov") as temp_dir:
        for size in range(1, _RESTART_STEPS + 1):
            factors = ["product", *(f"basis[{i}]" for i in range(size))]
            inner_products = [expr(f"sum({f} * product)").alias(f) for f in factors]
            observation = Observation()
            state = system.with_product(state, basis[size - 1]).observe(
                observation, *inner_products
            )
            state = materialize(state, "basis", temp_dir)
            norm_sq, *projections = observation.get.values()
            orthogonal_norm_sq = max(norm_sq - np.dot(projections, projections), 0)
            hessenberg[: size + 1, size - 1] = *projections, np.sqrt(orthogonal_norm_sq)
            submatrix, rhs = (
                hessenberg[: size + 1, :size],
                residual_norm * np.eye(size + 1)[0],
            )
            weights = np.linalg.lstsq(submatrix, rhs, rcond=None)[0]
            new_residual_norm = np.linalg.norm(submatrix @ weights - rhs)
            if new_residual_norm <= max(
                _TOLERANCE, _CYCLE_RESIDUAL_REDUCTION * residual_norm
            ):
                break
            if orthogonal_norm_sq <= _BREAKDOWN_TOLERANCE * norm_sq:
                break
            direction = (product - _linear_combination(projections)) / float(
                np.sqrt(orthogonal_norm_sq)
            )
            state = state.select(
                "node", "value", array_append(basis, direction).alias("basis")
            )
        updated_value = col("value") + _linear_combination(weights.tolist())
        return materialize(state.select("node", updated_value.alias("value")), "values")


def _linear_combination(weights: list[float]) -> Column:
    return expr(
        " + ".join(f"basis[{i}] * {weight!r}D" for i, weight in enumerate(weights))
    )
