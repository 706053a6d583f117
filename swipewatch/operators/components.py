"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases the
number of edges and needs few iterations even for long chains. Each step is a pre-aggregated minimum and a join, so the
neighbours of a high-degree node are never collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.sequences import Sequences
from swipewatch.sources.folders import checkpoint_dataframe

# Approximate number of edges contracted together within a task before the global iterations begin.
_LOCAL_EDGES = 200_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every ``node`` that is connected to another to its ``component``, identified by its smallest node.

    ``edges_df`` has the columns ``node`` and ``other``, both of the same sortable type.
    """
    oriented_df = edges_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    no_self_loops_df = checkpoint_dataframe(
        oriented_df.where(F.col("node") != F.col("other"))
    )
    contracted_df = checkpoint_dataframe(
        no_self_loops_df.coalesce(
            no_self_loops_df.count() // _LOCAL_EDGES + 1
        ).mapInPandas(_contract_local_components, no_self_loops_df.schema)
    )
    while not _is_star_forest(contracted_df):
        contracted_df = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(contracted_df)))
        )
    members_df = contracted_df.select("node", F.col("other").alias("component"))
    return members_df.unionByName(
        members_df.select(F.col("component").alias("node"), "component").distinct()
    )


def _contract_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Contract the components within each batch of edges into stars, to reduce the number of global iterations."""
    for batch in _coalesce_batches(batches):
        endpoints, node_ids = pd.factorize(
            pd.concat([batch["node"], batch["other"]]), sort=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame({"node": node_ids, "other": node_ids[root]})[
            root != np.arange(len(node_ids))
        ]


def _coalesce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LOCAL_EDGES:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. Edges always point from larger to smaller nodes."""
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("other").alias("lowest"))
        .withColumnRenamed("node", "other")
    )
    joined_df = (
        Sequences.of(edges_df, ["other"], ["node"]).attach(min_neighbour_df).rows
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "other").alias("other")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("other").alias("lowest"))
    joined_df = (
        Sequences.of(edges_df, ["node"], ["other"]).attach(min_neighbour_df).rows
    )
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("other", "node")).alias("is_source", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_source").alias("is_source"), F.count("*").alias("degree")
    )
    return degrees_df.where((F.col("is_source") == 1) & (F.col("degree") > 1)).isEmpty()
