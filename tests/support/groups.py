"""Brute-force reference implementation of connected components."""

from collections.abc import Iterable


def find_connected_components(edges: Iterable[Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its component. An edge connects all nodes it lists."""
    components: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {node: min(component) for component in components for node in component}
