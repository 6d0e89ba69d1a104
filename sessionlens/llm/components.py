"""Connected components for near-duplicate graphs, which consist of many dense clusters.

Each task contracts its local edges into stars, reducing a cluster to one edge per vertex before the
shuffle. Pointer jumping iterations then merge the stars built by different tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.batches import Batches, rebatch_by_key
from sessionlens.plans.iteration import iterate_until_converged
from sessionlens.plans.reuse import materialize


def connected_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from an ``id`` to a lower ``root``, map each ``id`` to the minimum id in its component."""

    def run_iteration(current_edges: DataFrame) -> DataFrame:
        # Materialize so the join does not share a shuffle with this aggregate and a skewed root can be split.
        parents = materialize(
            current_edges.groupBy("id").agg(F.min("root")).toDF("root", "above")
        )
        return (
            current_edges.join(parents, "root", "left")
            .selectExpr(
                "id", "coalesce(above, root) AS root", "above IS NOT NULL AS jumped"
            )
            .repartition("id")
            .sortWithinPartitions("id")
            .mapInArrow(_contract, "id bigint, root bigint, changed boolean")
        )

    return iterate_until_converged(materialize(edges), run_iteration)


def to_star_links(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity as the input, each pointing to the minimum vertex of its component."""
    vertices, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(vertices))
    return vertices[is_non_root], vertices[roots[is_non_root]]


def _contract(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "id"):
        ids = batch["id"].to_numpy()
        roots = batch["root"].to_numpy()
        has_multiple_roots = (ids[1:] == ids[:-1]) & (roots[1:] != roots[:-1])
        changed = has_multiple_roots.any() or batch["jumped"].true_count > 0
        ids, roots = to_star_links(ids, roots)
        yield pa.record_batch(
            {"id": ids, "root": roots, "changed": np.full(len(ids), changed)}
        )
