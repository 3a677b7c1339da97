"""Edges of the neighbour graph."""

from __future__ import annotations

import numpy as np

from citelake.llm import vector_graph


def test_a_crowded_node_considers_every_edge_back():
    angles = np.r_[0, np.linspace(1.5, 0.01, 300)]  # the nearest to node 0 comes last
    unit = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    graph = np.full((301, 4), -1)
    graph[1:, 0] = 0
    vector_graph.add_back_edges(unit, graph, np.arange(1, 301), 1.0)
    assert 300 in graph[0]
