"""Graph traversal to any depth in O(log depth) iterations using pointer doubling."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sparestock.sources.scratch import materialize


def traverse_links(
    links: DataFrame, extend: Callable[[DataFrame], DataFrame], source_col: str
) -> list[DataFrame]:
    """Apply ``extend`` until no more paths terminate, and return the links at each iteration.

    Each row links the node in ``source_col`` to a target node, and ``ended`` marks a terminal
    target. ``extend`` self-joins the rows, which doubles the path length. Depths are contiguous,
    so while any unresolved source is free of cycles, each iteration resolves at least one. Sources
    still unresolved after an iteration without progress are therefore on a cycle or lead into one.
    """
    iterations = [materialize(links)]
    previous_count = None
    while True:
        unresolved_count = (
            iterations[-1].filter("not ended").select(source_col).distinct().count()
        )
        if unresolved_count in (0, previous_count):
            return iterations
        iterations.append(materialize(extend(iterations[-1])))
        previous_count = unresolved_count


def traverse_ancestors(parents: DataFrame, node_col: str) -> list[DataFrame]:
    """Return the ancestors 1, 2, 4, ... levels up, given one direct ``ancestor`` per node.

    Where ``ended`` is true, the last iteration holds the node's root and its ``depth`` below it.
    """

    def extend_links(links: DataFrame) -> DataFrame:
        next_hops = links.selectExpr(
            f"{node_col} as ancestor", "struct(ancestor, depth, ended) as onward"
        )
        return links.join(next_hops, "ancestor", "left").selectExpr(
            node_col,
            "ifnull(onward.ancestor, ancestor) as ancestor",
            "depth + ifnull(onward.depth, 0) as depth",
            "ifnull(onward.ended, true) as ended",
        )

    initial_links = parents.selectExpr(
        node_col, "ancestor", "1 as depth", "false as ended"
    )
    return traverse_links(initial_links, extend_links, node_col)
