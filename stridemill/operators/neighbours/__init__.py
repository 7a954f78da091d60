"""Nearest-neighbour joins over feature vectors."""

from stridemill.operators.neighbours.join import (
    BROADCAST_POINTS,
    PointSet,
    Summary,
    knn_join,
    with_neighbours,
)

__all__ = ["BROADCAST_POINTS", "PointSet", "Summary", "knn_join", "with_neighbours"]
