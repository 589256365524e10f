"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from tickloom.llm.frames import skew_join
from tickloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the ``(low, high)`` edge list, where ``low < high``.

    The component id is its smallest node. The edge count never grows, the iteration count is logarithmic in component
    size, and a node's neighbours are never collected in one place.
    """
    low, high = col("low"), col("high")
    bidirectional = array(
        *(
            struct(src.alias("node"), dst.alias("other"))
            for src, dst in ((low, high), (high, low))
        )
    )
    min_node = least("node", F.min("other")).alias("component")
    while True:
        edges = materialize(edges.select(low, high))
        neighbours = edges.select(inline(bidirectional)).groupBy("node")
        nodes = materialize(neighbours.agg(min_node, count("*").alias("degree")))
        # Converged: all components are stars once every node with a smaller neighbour has degree 1.
        if not nodes.where(
            (col("component") < col("node")) & (col("degree") > 1)
        ).count():
            return nodes.drop("degree")

        rewired = skew_join(
            edges, nodes.select(col("node").alias("low"), "component"), ["low"]
        )
        rewired = rewired.select(high, col("component").alias("low"))
        rewired = skew_join(
            rewired, rewired.groupBy(high).agg(F.min(low).alias("lowest")), ["high"]
        )
        new_high = when(low == col("lowest"), high).otherwise(low)
        edges = rewired.select(
            col("lowest").alias("low"), new_high.alias("high")
        ).distinct()
