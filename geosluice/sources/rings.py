"""Group the flat ring list of a Shapefile polygon into shells and their holes."""

from __future__ import annotations

import numpy as np


def group_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons in file order, each a shell followed by its holes.

    Clockwise rings are shells. Any other ring is a hole of the smallest shell that contains it,
    or a shell itself if none does, because writers often get the winding order wrong.
    """
    if len(rings) < 2:
        return [[ring] for ring in rings]
    areas = np.array([_signed_area(ring) for ring in rings])
    bbox_min = np.array([ring.min(axis=0) for ring in rings])
    bbox_max = np.array([ring.max(axis=0) for ring in rings])
    shells = np.flatnonzero(areas < 0)
    shells = shells[np.argsort(-areas[shells], kind="stable")]

    polygons = {shell: [rings[shell]] for shell in shells}
    for index in np.flatnonzero(~(areas < 0)):
        covers_bbox = (
            (bbox_min[shells] <= bbox_min[index])
            & (bbox_max[shells] >= bbox_max[index])
        ).all(axis=1)
        containing_shells = (
            shell
            for shell in shells[covers_bbox]
            if _contains(rings[shell], rings[index])
        )
        polygons.setdefault(next(containing_shells, index), []).append(rings[index])
    return [polygons[index] for index in sorted(polygons)]


def _relative_edges(
    ring: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return edge start and end points relative to ``origin``, and the cross product of each pair."""
    starts = ring - origin
    ends = np.concatenate((starts[1:], starts[:1]))
    return starts, ends, starts[:, 0] * ends[:, 1] - ends[:, 0] * starts[:, 1]


def _signed_area(ring: np.ndarray) -> float:
    return _relative_edges(ring, ring[0])[2].sum() / 2


def _contains(shell: np.ndarray, ring: np.ndarray) -> bool:
    """Test containment by ray casting from the first vertex off the shell boundary; rings may touch but not cross."""
    for vertex in ring:
        starts, ends, cross = _relative_edges(shell, vertex)
        if not np.any((cross == 0) & ((starts * ends).sum(axis=1) <= 0)):
            crosses_x_axis = (starts[:, 1] > 0) != (ends[:, 1] > 0)
            return (
                np.count_nonzero(crosses_x_axis & ((cross > 0) == (ends[:, 1] > 0))) % 2
                == 1
            )
    return True
