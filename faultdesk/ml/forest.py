"""A random forest classifier bundled with its fitted feature encoding."""

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultdesk.functions.decision import (
    ACTIONS,
    OUTCOMES,
    PROBABILITY_COLUMNS,
    DecisionBranches,
    most_probable_branch,
)
from faultdesk.functions.expressions import array_of, columns, quoted
from faultdesk.ml.features import (
    ALL_INPUTS,
    INPUTS_AT_OPENING,
    Encoding,
    Inputs,
    label_index,
    with_category_indices,
)
from faultdesk.ml.voting import TreeEnsemble, probabilities, load_tree_ensemble
from faultdesk.session import ensure_min_partitions
from faultdesk.sources.files import Folder
from faultdesk.sources.scratch import materialize, create_scratch_folder

PREDICTION_COLUMN = "prediccion"

_CATEGORY_INDICES_COLUMN = "_places"


@dataclass(frozen=True)
class ModelConfig:
    """A classifier's label, input columns and random forest hyperparameters.

    The forest is trained on at most ``rows_per_class`` distinct rows per class, distributed over
    ``fit_tasks`` partitions. Encoding, evaluation and scoring always use all rows.
    """

    label: str
    classes: DecisionBranches
    inputs: Inputs
    trees: int
    max_depth: int
    features_per_split: str = "sqrt"
    min_leaf_rows: int = 1
    seed: int = 42
    rows_per_class: int = 10_000
    fit_tasks: int = 8


# Predicts the recommended action. The label is a rule over the inputs, so deep trees are safe.
ACTION_MODEL_CONFIG = ModelConfig(
    "accion_recomendada", ACTIONS, ALL_INPUTS, trees=300, max_depth=12
)
# Predicts the actual fault outcome. The label is noisy, so shallow trees limit overfitting.
OUTCOME_MODEL_CONFIG = ModelConfig(
    "forma_resolucion",
    OUTCOMES,
    INPUTS_AT_OPENING,
    trees=30,
    max_depth=6,
    features_per_split="0.4",
    min_leaf_rows=10,
)


@dataclass(frozen=True)
class Classifier:
    """A trained model that scores unencoded ticket columns.

    ``voters`` holds the trees of ``forest`` in a layout optimized for batch scoring.
    """

    classes: DecisionBranches
    encoding: Encoding
    forest: RandomForestClassificationModel
    voters: TreeEnsemble = field(compare=False, repr=False)

    @classmethod
    def fit(cls, rows: DataFrame, config: ModelConfig) -> "Classifier":
        """Fit the encoding, balanced class weights and the forest using only the given rows."""
        encoding = Encoding.fit(rows, config.inputs)
        sample_df = encoding.with_vector(
            materialize(sample_training_rows(rows, config)), "features"
        )
        label_expr = label_index(config.label, config.classes)
        # Bagging and the node ID cache depend on row position, so partition and sort by content
        # to keep it deterministic regardless of input file layout or executor loss.
        sorted_df = (
            sample_df.selectExpr("features", f"{label_expr} AS label", "peso", "draw")
            .repartition(config.fit_tasks, "draw")
            .sortWithinPartitions("draw", "label", "features", "peso")
        )
        # Declare the class count so that classes absent from training still get a probability.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(config.classes)}
        }
        estimator = RandomForestClassifier(
            numTrees=config.trees,
            maxDepth=config.max_depth,
            featureSubsetStrategy=config.features_per_split,
            minInstancesPerNode=config.min_leaf_rows,
            seed=config.seed,
            weightCol="peso",
            cacheNodeIds=True,
        )
        train_df = sorted_df.withColumn("features", array_to_vector("features"))
        forest = estimator.fit(train_df.withMetadata("label", label_metadata))
        # MLlib only exposes leaf class weights to Python through a saved model.
        scratch_path = f"{create_scratch_folder(rows.sparkSession, 'model')}/forest"
        forest.save(scratch_path)
        return cls(
            config.classes,
            encoding,
            forest,
            load_tree_ensemble(rows.sparkSession, scratch_path),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        folder = Folder(spark, path)
        return cls(
            DecisionBranches(*json.loads(folder.read_text("classes.json"))),
            Encoding.load(spark, path),
            RandomForestClassificationModel.load(f"{path}/forest"),
            load_tree_ensemble(spark, f"{path}/forest"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest, its encoding with the input schema, and its class names to a folder."""
        self.forest.save(f"{path}/forest")
        self.encoding.save(path)
        Folder(spark, path).write_text("classes.json", json.dumps(self.classes))

    def score(
        self,
        rows: DataFrame,
        prediction_col: str = PREDICTION_COLUMN,
        indices_col: str | None = None,
    ) -> DataFrame:
        """Add the most probable class as ``prediction_col``, and the probability of each class.

        If ``with_category_indices`` has already been applied for this model's encoding, pass its
        output column as ``indices_col``. The rows are then scored without repartitioning.
        """
        indexed_df = (
            rows
            if indices_col
            else with_category_indices(
                ensure_min_partitions(rows), {_CATEGORY_INDICES_COLUMN: self.encoding}
            )
        )
        index_exprs = [
            f"{indices_col or _CATEGORY_INDICES_COLUMN}[{i}]"
            for i in range(len(self.encoding.categories))
        ]
        class_probs = probabilities(
            self.voters, self.encoding.plain_values(), index_exprs
        )
        scored_df = indexed_df.withColumn("_p", class_probs)
        return scored_df.selectExpr(
            *rows.columns,
            *(f"_p[{i}] AS {name}" for i, name in enumerate(PROBABILITY_COLUMNS)),
        ).withColumn(prediction_col, F.expr(most_probable_branch(self.classes)))

    def feature_importance(self, k: int = 20) -> DataFrame:
        """Return the top ``k`` features by their share of the total decrease in Gini impurity."""
        importances = self.forest.featureImportances
        indices = array_of(map(str, importances.indices))
        values = array_of(
            f"{value!r}D" for value in [0.0, *importances.values.tolist()]
        )
        importance_expr = f"{values}[int(array_position({indices}, posicion))]"
        return (
            self.encoding.feature_names()
            .select("variable", *columns(importancia=importance_expr))
            .orderBy(F.desc("importancia"), "variable")
            .limit(k)
            .selectExpr(
                "row_number() OVER (ORDER BY importancia DESC, variable) AS puesto", "*"
            )
        )


def sample_training_rows(rows: DataFrame, config: ModelConfig) -> DataFrame:
    """Return deduplicated training rows with a weight (``peso``) that sums to 1 per class.

    Classes over the row limit are downsampled with priority sampling: a row's priority is its
    duplicate count divided by a seeded hash (``draw``) scaled to (0, 1]. Its weight is proportional
    to the larger of its duplicate count and the sampling threshold, so a heavily duplicated row
    keeps its share of the weight without displacing other rows from the sample.
    """
    label_col = config.label
    input_cols = config.inputs.names
    limit = config.rows_per_class
    distinct_df = (
        rows.groupBy(label_col, *input_cols)
        .agg(*columns(copies="count(*)"))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), *input_cols))
        .withColumn("priority", F.expr("copies * pow(2, 53) / ((draw >>> 11) + 1)"))
    )
    sort_order = F.desc("priority"), *input_cols
    top_per_class = (
        distinct_df.filter(f"{label_col} = {quoted(class_name)}")
        .orderBy(*sort_order)
        .limit(limit + 1)
        for class_name in config.classes
    )
    class_window = Window.partitionBy(label_col)
    threshold = F.when(
        F.count("*").over(class_window) > limit, F.min("priority").over(class_window)
    )
    return (
        reduce(DataFrame.union, top_per_class)
        .withColumn(
            "stands_for", F.greatest("copies", threshold).cast("decimal(28, 6)")
        )
        .withColumn("place", F.row_number().over(class_window.orderBy(*sort_order)))
        .filter(F.col("place") <= limit)
        .withColumn(
            "peso",
            F.col("stands_for").cast("double") / F.sum("stands_for").over(class_window),
        )
        .select(label_col, *input_cols, "draw", "peso")
    )
