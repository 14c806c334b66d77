"""Brute-force reference implementations of the graph and similarity operators."""

from fractions import Fraction


def components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        map(sorted, {frozenset(component) for component in component_by_node.values()})
    )


def chain_end(successors, node):
    for hops in range(len(successors) + 1):
        if node not in successors:
            return node, hops
        node = successors[node]
    return None, None


def nearest(memberships, sources):
    """Map each (node, kind) to its nearest (hops, source), running a separate BFS per source."""
    best = {}
    for source, kind in sources:
        visited, frontier, hops = set(), {source}, 0
        while frontier:
            for node in frontier:
                best[node, kind] = min(
                    best.get((node, kind), (hops, source)), (hops, source)
                )
            visited |= frontier
            hubs = {hub for node, hub in memberships if node in frontier}
            frontier, hops = {
                node for node, hub in memberships if hub in hubs
            } - visited, hops + 1
    return best


def within_one_edit(left, right):
    if left and right and left[0] == right[0]:
        return within_one_edit(left[1:], right[1:])
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def jaccard(*texts):
    left, right = ({text[i : i + 3] for i in range(len(text) - 2)} for text in texts)
    return Fraction(len(left & right), len(left | right) or 1)
