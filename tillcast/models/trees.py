"""Export fitted trees as a table for auditing and for scoring without MLlib."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from tillcast.frames import small_frame
from tillcast.models.boosting import ValueModels
from tillcast.operators.rfm import FEATURES, Labels
from tillcast.sources import files


def build_tree_table(
    spark: SparkSession, models: ValueModels, version_uri: str, labels: Labels
) -> DataFrame:
    """Return one row per ``target``, ``tree`` and ``node`` of the models saved at ``version_uri``.

    Node 1 is the root. Node k routes customers whose ``feature`` is at most ``threshold`` to node
    2k, and the others to 2k + 1. A prediction is the sum of ``leaf_value`` over the trees.
    """
    rows = []
    for target, ensemble in models.ensembles.items():
        # MLlib saves nodes as Parquet. Collecting them is safe: the model already fits in memory.
        nodes_df = spark.read.parquet(files.join(version_uri, target.output, "data"))
        nodes = {
            (row.treeID, row.nodeData.id): row.nodeData for row in nodes_df.collect()
        }
        for tree_id, weight in enumerate(ensemble.treeWeights):
            node_rows = _traverse_tree(nodes, tree_id, weight)
            rows += [
                (getattr(labels, target.label), tree_id + 1, *node)
                for node in node_rows
            ]
    return small_frame(
        spark,
        rows,
        "target string, tree int, node int, feature string, threshold double, leaf_value double, "
        "customers long",
    )


def _traverse_tree(
    nodes: Mapping[tuple[int, int], Row], tree_id: int, weight: float
) -> Iterator[tuple]:
    stack = [(1, nodes[tree_id, 0])]
    while stack:
        node_number, node = stack.pop()
        # Use the weighted count, since a training row may represent many customers.
        num_customers = round(node.impurityStats[0])
        if node.leftChild < 0:
            yield node_number, None, None, node.prediction * weight, num_customers
        else:
            (threshold,) = node.split.leftCategoriesOrThreshold
            yield node_number, FEATURES[
                node.split.featureIndex
            ], threshold, None, num_customers
            stack.append((2 * node_number + 1, nodes[tree_id, node.rightChild]))
            stack.append((2 * node_number, nodes[tree_id, node.leftChild]))
