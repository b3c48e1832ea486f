import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from fitwright.operators.binning import find_midpoint_splits
from fitwright.operators.frames import create_local_df
from fitwright.operators.trees import Node, TreeSettings, fit_trees
from fitwright.plans import rentals
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def holdout(spark, medium_tables):
    return rentals.RentalHoldout.read(spark, medium_tables)


@pytest.fixture(scope="module")
def points(holdout):
    return holdout.points.orderBy("instant").toPandas()


def sum_squared_deviations(labels):
    return ((labels - labels.mean()) ** 2).sum() if len(labels) else 0.0


def traverse_tree(nodes, features, max_depth):
    node = nodes[1]
    while node.feature is not None and node.number < 2**max_depth:
        node = nodes[2 * node.number + int(features[node.feature] > node.threshold)]
    return node


def baseline_rmse(points):
    errors = points.label[~points.is_train] - points.label[points.is_train].mean()
    return (errors**2).mean() ** 0.5


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [([1], 10), ([2], 10), ([5], 30), ([6], 30)],
            [
                Node(1, 0, 3.5, 4, 20),
                Node(2, None, None, 2, 10),
                Node(3, None, None, 2, 30),
            ],
        ),
        ([([1], 7), ([2], 7)], [Node(1, None, None, 2, 7)]),
        ([([1], 6), ([1], 8)], [Node(1, None, None, 2, 7)]),
        ([([1], 7)], [Node(1, None, None, 1, 7)]),
    ],
)
def test_small_trees_match_hand_computed_nodes(spark, rows, expected):
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    points = create_local_df(
        spark, keyed_rows, "id int, features array<double>, label double"
    )
    tree = fit_trees(points, {"tree": TreeSettings()})["tree"]
    assert list(tree.nodes.values()) == expected


def test_splits_are_exact_quantiles_regardless_of_partitioning(spark):
    thresholds = []
    for n_partitions in (1, 2, 5):
        ids = spark.range(60_000, numPartitions=n_partitions)
        points = ids.selectExpr(
            "id", "array(double(id)) as features", "double(id) as label"
        )
        nodes = fit_trees(points, {"tree": TreeSettings()})["tree"].nodes.values()
        thresholds.append(
            sorted(node.threshold for node in nodes if node.feature is not None)
        )
    assert thresholds[0] == thresholds[1] == thresholds[2]
    assert thresholds[0] == [boundary - 0.5 for boundary in range(7500, 60_000, 7500)]


@pytest.mark.parametrize("n_partitions", [2, 4, 5])
def test_splits_on_rare_binary_feature(spark, n_partitions):
    flag = "double(id % 100000 = 7)"
    ids = spark.range(400_000, numPartitions=n_partitions)
    points = ids.selectExpr(
        f"array(double(id % 3), {flag}) as features", f"9 - 9 * {flag} as label"
    )
    tree = fit_trees(points, {"tree": TreeSettings()})["tree"]
    assert [node[:4] for node in tree.nodes.values()] == [
        (1, 1, 0.5, 400_000),
        (2, None, None, 399_996),
        (3, None, None, 4),
    ]
    assert "Python" not in get_physical_plan(tree.predict(points))


def test_nodes_have_correct_stats_and_optimal_splits(
    spark, medium_tables, holdout, points
):
    model_rows = rentals.rental_tree_models(spark, medium_tables).collect()
    training = points[points.is_train]
    for name, tree in rentals.TREES.items():
        x, y = np.stack(training[tree.features]), training.label.to_numpy()
        nodes = sorted(Node(*row[1:]) for row in model_rows if row.model == name)
        candidates = find_midpoint_splits(
            holdout.training, tree.features, tree.max_bins
        )
        assert {feature for feature, _ in candidates} == set(
            np.flatnonzero(np.ptp(x, axis=0))
        )
        assert np.bincount([feature for feature, _ in candidates]).max() <= 7
        rows_by_node = {1: np.arange(len(y))}
        for node in nodes:
            rows = rows_by_node.pop(node.number)
            assert (node.n_rows, node.prediction) == (
                len(rows),
                pytest.approx(y[rows].mean()),
            )
            left_masks = {split: x[rows, split[0]] <= split[1] for split in candidates}
            sse_by_split = {
                split: sum_squared_deviations(y[rows[left]])
                + sum_squared_deviations(y[rows[~left]])
                for split, left in left_masks.items()
            }
            if node.feature is not None:
                split = (node.feature, node.threshold)
                assert sse_by_split[split] == pytest.approx(min(sse_by_split.values()))
                rows_by_node[2 * node.number] = rows[left_masks[split]]
                rows_by_node[2 * node.number + 1] = rows[~left_masks[split]]
            elif node.number < 2**10:
                assert sum_squared_deviations(y[rows]) == pytest.approx(
                    min(sse_by_split.values())
                )
        assert not rows_by_node
        assert nodes[-1].number < 2**11


def test_truncated_tree_matches_shallow_tree_predictions(holdout, points):
    settings_by_depth = {
        depth: TreeSettings("raw_features", depth, 16) for depth in (3, 7)
    }
    trees = fit_trees(holdout.points.where("is_train"), settings_by_depth)
    truncated = (
        trees[7].predict_at_depths(holdout.points, [3, 7]).orderBy("instant").toPandas()
    )
    for depth, tree in trees.items():
        leaves = [
            traverse_tree(trees[7].nodes, features, depth)
            for features in points.raw_features
        ]
        predictions = (
            tree.predict(holdout.points).orderBy("instant").toPandas().prediction
        )
        assert list(truncated.prediction[truncated.max_depth == depth]) == [
            node.prediction for node in leaves
        ]
        assert list(predictions) == [node.prediction for node in leaves]
        assert trees[7].count_leaves(depth) == len(set(leaves))


def test_both_trees_beat_mean_baseline_on_holdout(spark, medium_tables, points):
    predictions = rentals.rental_tree_predictions(spark, medium_tables).toPandas()
    assert set(predictions.model) == set(rentals.TREES)
    for _, rows in predictions.groupby("model"):
        assert sorted(rows.instant) == list(points.instant[~points.is_train])
        assert (
            (rows.actual - rows.prediction) ** 2
        ).mean() ** 0.5 < 0.8 * baseline_rmse(points)


def test_training_rmse_decreases_with_depth(spark, medium_tables, points):
    sweep = (
        rentals.rental_sweep_tree_params(spark, medium_tables)
        .orderBy("max_depth")
        .toPandas()
    )
    assert len(sweep) == 12
    assert (sweep.n_test == (~points.is_train).sum()).all()
    assert (sweep.n_leaves <= 2**sweep.max_depth).all()
    assert (sweep.rmse < 0.8 * baseline_rmse(points)).all()
    assert sweep.groupby("max_bins").train_rmse.is_monotonic_decreasing.all()


def test_bin_thresholds_match_quantiles(spark, medium_tables, points):
    x = np.stack(points.raw_features[points.is_train])
    thresholds = collect_sorted_rows(
        rentals.approx_bin_thresholds(spark, medium_tables)
    )
    assert len(thresholds) == 12 * 7
    for feature, split_index, threshold in thresholds:
        assert threshold in x[:, feature]
        assert (x[:, feature] < threshold).mean() <= split_index / 8 + 0.002
        assert (x[:, feature] <= threshold).mean() >= split_index / 8 - 0.002


def test_fit_with_many_splits_limits_partition_size_and_is_deterministic(
    spark, monkeypatch
):
    original_fit = DecisionTreeRegressor.fit
    max_partition_sizes = []

    def spy_fit(regressor, train_df):
        sizes = train_df.selectExpr("spark_partition_id() part").groupBy("part").count()
        max_partition_sizes.append(max(n_rows for _, n_rows in sizes.collect()))
        return original_fit(regressor, train_df)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", spy_fit)
    trees = []
    for n_partitions in (1, 4):
        ids = spark.range(40_000, numPartitions=n_partitions)
        points = ids.selectExpr(
            "array(double(id % 500)) features", "double(id % 500 % 170) label"
        )
        trees.append(
            fit_trees(points, {"tree": TreeSettings("features", 2, 500)})["tree"]
        )
    assert len(trees[0].cuts) == 499 and trees[0] == trees[1]
    assert max(max_partition_sizes) * 499 * 4 < 64 * 1024 * 1024
