"""Regression trees, trained with ``pyspark.ml`` and exposed as node tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.functions.arrays import let, array_literal
from fitwright.operators.binning import Split, find_midpoint_splits
from fitwright.operators.frames import cached
from fitwright.session import run_concurrently, tasks_for
from fitwright.storage import new_output_path

NODE_SCHEMA = (
    "node int, feature int, threshold double, n_rows bigint, prediction double"
)

# Bytes Spark stores during training per point and per candidate split of each point.
# This data is scanned at every tree level.
_POINT_BYTES = 48
_SPLIT_BYTES = 4
_BYTES_PER_TASK = (1024 * 1024, 64 * 1024 * 1024)


class Node(NamedTuple):
    """A tree node. The root is 1; node n routes values <= its threshold to 2n, others to 2n + 1."""

    number: int
    feature: int | None
    threshold: float | None
    n_rows: int
    prediction: float


@dataclass(frozen=True)
class TreeSettings:
    """The feature array column, the maximum depth, and the number of bins per feature."""

    features: str = "features"
    max_depth: int = 10
    max_bins: int = 8


@dataclass(frozen=True)
class RegressionTree:
    """A tree fitted by variance reduction on ``label``. ``cuts`` holds its candidate splits."""

    settings: TreeSettings
    cuts: list[Split]
    nodes: dict[int, Node]

    def count_leaves(self, max_depth: int) -> int:
        """Return the number of leaves in the tree truncated at ``max_depth``."""
        internal_nodes = (
            node for node in self.nodes.values() if node.feature is not None
        )
        return 1 + sum(node.number < 2**max_depth for node in internal_nodes)

    def predict(self, points: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the mean training label of each point's leaf as ``output_col``."""
        return points.withColumn(output_col, self._walk(F.lit(self.settings.max_depth)))

    def predict_at_depths(self, points: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Return one row per point and ``max_depth``, with the truncated tree's ``prediction``.

        Training is greedy, so truncating a deep tree is equivalent to fitting with a lower depth
        limit, and a single fit covers a whole depth sweep.
        """
        with_depths = points.withColumn(
            "max_depth", F.explode(array_literal(list(depths), "array<int>"))
        )
        return with_depths.withColumn("prediction", self._walk(F.col("max_depth")))

    def _walk(self, depth: Column) -> Column:
        """Return the prediction ``depth`` levels below the root. Leaves point to themselves."""
        node_index = {number: i for i, number in enumerate(self.nodes)}
        node_rows = [
            node._asdict()
            | {"low": node_index.get(2 * n, i), "high": node_index.get(2 * n + 1, i)}
            for i, (n, node) in enumerate(self.nodes.items())
        ]
        fields = (
            "feature: int, threshold: double, prediction: double, low: int, high: int"
        )

        def traverse(node_table: Column, values: Column) -> Column:
            def select_child(i: Column, _: Column) -> Column:
                goes_left = (
                    F.get(values, node_table[i]["feature"])
                    <= node_table[i]["threshold"]
                )
                return F.when(goes_left, node_table[i]["low"]).otherwise(
                    node_table[i]["high"]
                )

            final_index = F.aggregate(
                F.array_repeat(F.lit(0), depth), F.lit(node_index[1]), select_child
            )
            return node_table[final_index]["prediction"]

        nodes = array_literal(node_rows, f"array<struct<{fields}>>")
        features = F.col(self.settings.features)
        return let(
            nodes, lambda node_table: let(features, partial(traverse, node_table))
        )


def fit_trees[K](
    points: DataFrame, settings_by_key: Mapping[K, TreeSettings]
) -> dict[K, RegressionTree]:
    """Fit one tree on all points per entry of ``settings_by_key``, or none if the input is empty.

    Spark picks thresholds for continuous features from a sample, which misses rare values and
    depends on the partitioning. Candidate splits are therefore computed here from all rows and
    passed to Spark as binary features, which it does not bin again. This makes rows many times
    larger, so they are repartitioned if a partition would exceed the per-task size limit.
    """
    n_points, mean_label = points.agg(F.count("*"), F.avg("label")).first()
    if not n_points:
        return {}
    max_partition_rows = (
        points.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )

    def fit_tree(settings: TreeSettings) -> RegressionTree:
        if not (
            splits := find_midpoint_splits(points, settings.features, settings.max_bins)
        ):
            return RegressionTree(
                settings, splits, {1: Node(1, None, None, n_points, mean_label)}
            )
        binary_attrs = [{"idx": i} for i in range(len(splits))]
        metadata = {
            "ml_attr": {"attrs": {"binary": binary_attrs}, "num_attrs": len(splits)}
        }
        regressor = DecisionTreeRegressor(maxDepth=settings.max_depth, maxBins=2)
        train_df = points.select("label", settings.features)
        row_bytes = _POINT_BYTES + _SPLIT_BYTES * len(splits)
        if max_partition_rows * row_bytes > max(_BYTES_PER_TASK):
            train_df = train_df.repartition(
                tasks_for(train_df.sparkSession, n_points * row_bytes, *_BYTES_PER_TASK)
            )
        with cached(
            train_df.select("label", _split_indicators(settings.features, splits))
        ) as examples:
            # Warm the cache. fit() first reads one row, which would populate it one task at a time.
            examples.count()
            vector = array_to_vector(examples.sides).alias(
                "features", metadata=metadata
            )
            model = regressor.fit(examples.select("label", vector))
        return RegressionTree(
            settings, splits, _read_nodes(points.sparkSession, model, splits)
        )

    trees = run_concurrently(
        points.sparkSession,
        *[partial(fit_tree, settings) for settings in settings_by_key.values()],
    )
    return dict(zip(settings_by_key, trees, strict=True))


def _split_indicators(features_col: str, splits: list[Split]) -> Column:
    """Return one indicator per split: 1 if the feature exceeds the threshold, otherwise 0."""
    split_array = array_literal(
        [split._asdict() for split in splits],
        "array<struct<feature: int, threshold: double>>",
    )

    def binarize(values: Column) -> Column:
        return F.transform(
            split_array,
            lambda split: (values[split.feature] > split.threshold).cast("tinyint"),
        )

    return let(F.col(features_col), binarize).alias("sides")


def _read_nodes(
    spark: SparkSession, model: DecisionTreeRegressionModel, splits: list[Split]
) -> dict[int, Node]:
    """Return the model's nodes in preorder, keyed by node number."""
    # PySpark exposes nodes only through the saved model. The depth limit bounds the collect().
    model_path = new_output_path(spark, "tree")
    model.save(model_path)
    rows_by_id = {
        row.id: row for row in spark.read.parquet(f"{model_path}/data").collect()
    }
    nodes, stack = {}, [(1, rows_by_id[0])]
    while stack:
        number, row = stack.pop()
        split = (None, None)
        if row.leftChild >= 0:
            split = splits[row.split.featureIndex]
            left_id = row.leftChild
            right_id = row.rightChild
            if row.split.leftCategoriesOrThreshold == [1.0]:
                left_id, right_id = right_id, left_id
            stack += [
                (2 * number + 1, rows_by_id[right_id]),
                (2 * number, rows_by_id[left_id]),
            ]
        nodes[number] = Node(number, *split, row.rawCount, row.prediction)
    return nodes
