"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from armsize.operators.joins import MaterializedLookup
from armsize.storage import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` that has an edge (``a``, ``b``) to another node.

    A component's id is one of its nodes. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020): every node maps to the neighbour with
    the lowest hash, which shrinks any graph, including long chains, by a constant fraction. The
    iteration count is thus logarithmic and the edge count never grows. Each iteration is
    checkpointed to shared storage, so losing an executor recomputes at most one.
    """
    mappings: list[MaterializedLookup] = []
    edges = snapshot(edges.where("a <> b").select("a", "b"), "links")
    while not edges.isEmpty():
        mappings.append(
            MaterializedLookup.of(_find_min_neighbours(edges, len(mappings)), "moves")
        )
        edges = snapshot(_contract_edges(edges, mappings[-1]), "links")
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.named("component", "final")
        joined = final_labels.join_to(
            mapping.table, ["component"], spread_by=["node"], how="left"
        )
        labels = MaterializedLookup.of(
            joined.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return labels.table


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    Two of every three iterations rank by id instead of hash, which contracts a star graph of any
    size to a single node.
    """
    rank_template = f"xxhash64({iteration}, {{}})" if iteration % 3 == 2 else "{}"
    min_endpoint = (
        f"if({rank_template.format('a')} < {rank_template.format('b')}, a, b) AS lower"
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
    return endpoints.groupBy("node").agg(
        expr(f"min_by(lower, {rank_template.format('lower')}) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: MaterializedLookup) -> DataFrame:
    for endpoint, other in [("a", "b"), ("b", "a")]:
        edges = mapping.named(endpoint, f"moved_{endpoint}").join_to(
            edges, [endpoint], spread_by=[other]
        )
    return (
        edges.where("moved_a <> moved_b")
        .selectExpr("least(moved_a, moved_b) AS a", "greatest(moved_a, moved_b) AS b")
        .distinct()
    )
