"""NumPy kernel that computes connected components within a partition.

The module is pickled by value, so executors do not need this package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the lowest-ranked node of its partition-local connected component."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([edges.high, edges.low]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([edges.high_rank, edges.low_rank])[first_indices]
    rank_order = np.argsort(ranks, kind="stable")
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pd.DataFrame({"node": nodes, "piece": nodes[parent]})
