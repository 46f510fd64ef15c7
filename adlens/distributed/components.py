"""Connected components of a graph represented as an edge list.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): each node merges into the neighbour with the smallest hash. Each step shrinks the graph by a constant
factor on average, regardless of its diameter, so the total work is linear in the number of edges.
"""

from pyspark.sql import DataFrame

from adlens.distributed.joins import SaltedJoin
from adlens.functions.frames import aggregate
from adlens.session import materialize

# The first steps compare node IDs instead of hashes, which collapses cliques and most star graphs immediately.
_ORDERED_STEPS = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another node by an edge ``(a, b)``.

    Each component is labelled with one of its node IDs. The graph is contracted until no edges remain.
    """
    edges_df = materialize(_normalize_edges(edges_df))
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = materialize(_find_min_neighbours(edges_df, step=len(mappings)))
        edges_df = materialize(_normalize_edges(_contract_edges(edges_df, mapping_df)))
        mappings.append(mapping_df)

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = SaltedJoin(mapping_df, ["component"]).join(
            labels_df.toDF("component", "label"), "left"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(label, component) AS component"
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges_df: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by ID or by hash depending on ``step``."""
    if step < _ORDERED_STEPS:
        candidates_df = edges_df.selectExpr(
            "explode(array(a, b)) AS node", "a AS offer"
        )
        return aggregate(candidates_df, ["node"], "min(offer) AS component")
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({step}, a) < xxhash64({step}, b), a, b) AS offer",
    )
    return aggregate(
        candidates_df, ["node"], f"min_by(offer, xxhash64({step}, offer)) AS component"
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Map edge endpoints to their merged nodes, salting the joins to avoid skew from high-degree nodes."""
    join_on_b = SaltedJoin(edges_df, ["b"])
    a_mapped_df = SaltedJoin(join_on_b.salted, ["a"]).join(
        mapping_df.toDF("a", "merged_a")
    )
    return join_on_b.join(
        mapping_df.toDF("b", "merged_b"), salted=a_mapped_df
    ).selectExpr("merged_a AS a", "merged_b AS b")
