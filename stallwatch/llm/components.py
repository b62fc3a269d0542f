"""Connected components of an edge list, using only joins and partial aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, lit

from stallwatch.llm.documents import corpus_scratch_scope
from stallwatch.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest id in its component.

    In each iteration, every node takes its smallest neighbour as its parent. Each edge is then replaced by two edges
    to the smaller parent: one from its larger endpoint and one from the larger parent. This preserves the components
    and halves path lengths until only star graphs remain. No task ever needs all the edges of one node.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    with corpus_scratch_scope(edge_list.sparkSession) as persist_result:
        edges = stage(
            edge_list.select(*endpoints, lit(True).alias("moved")).filter(
                "node != root"
            ),
            "edges",
        )
        while edges.filter("moved").count():
            parents = stage(
                edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
            )
            with_parents = edges.join(parents, "node").join(
                parents.toDF("root", "other_parent"), "root", "left"
            )
            parent_cols = col("parent"), coalesce("other_parent", "root")
            is_changed = (parent_cols[0] != col("root")) | (
                parent_cols[1] != col("root")
            )
            nodes = explode(array("node", greatest(*parent_cols))).alias("node")
            new_edges = with_parents.select(
                nodes, least(*parent_cols).alias("root"), is_changed.alias("moved")
            ).filter("node != root")
            edges = stage(
                new_edges.groupBy("node", "root").agg(F.max("moved").alias("moved")),
                "edges",
            )
        return persist_result(edges.drop("moved"), "components")
