"""The churn random forest: label and category encodings, fitting, scoring, persistence.

The label indexer and the categorical feature indexer are fitted on all
training rows before the split, as the forest needs every label and
category known up front; the forest itself sees only the training side.
Predictions are always decoded back to churn labels, because the label
indexer puts the more frequent label first and churners can be the majority.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.operators.labels import SingleClassError
from dormancy.operators.vectors import as_ml_vectors

CHURN_LABEL = "1.0"


@dataclasses.dataclass(frozen=True)
class ForestParams:
    num_trees: int = 20
    max_depth: int = 5
    max_categories: int = 4
    seed: int = 7


class ChurnModel:
    """A fitted pipeline: label indexer, feature indexer, forest, label decoder."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @property
    def labels(self) -> list[str]:
        return list(self.pipeline.stages[0].labels)

    @property
    def churn_index(self) -> int:
        return self.labels.index(CHURN_LABEL)

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.pipeline.stages[2]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (0.0/1.0 in churn terms) and ``churn_probability``.

        ``rows`` carry ``features`` as an array of doubles in model order.
        The prediction is the label with the larger probability; on an exact
        tie it is the label that was more frequent in training.
        """
        scored = self.pipeline.transform(as_ml_vectors(rows))
        churn_probability = vector_to_array(F.col("probability"))[self.churn_index]
        return scored.select(
            *rows.columns,
            F.col("predictedLabel").cast("double").alias("prediction"),
            churn_probability.alias("churn_probability"),
        )

    def save(self, path: str) -> None:
        self.pipeline.write().save(path)

    @classmethod
    def load(cls, path: str) -> "ChurnModel":
        return cls(PipelineModel.load(path))

    def tree_summary(self, spark: SparkSession) -> DataFrame:
        """One row per tree: its index, depth (a single leaf is 0) and node count."""
        rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(self.forest.trees)]
        return spark.createDataFrame(rows, "tree INT, depth INT, nodes INT")


def fit_churn_model(
    training: DataFrame, train_rows: DataFrame, params: ForestParams = ForestParams()
) -> ChurnModel:
    """Fit encoders on ``training`` (all rows) and the forest on ``train_rows``.

    Both frames carry ``features`` (array of doubles) and ``label``.  Fails
    with ``SingleClassError`` unless ``training`` holds both labels; the
    label encoder's fit, which counts the labels anyway, provides the check.
    """
    all_rows = as_ml_vectors(training.select("features", "label"))
    label_indexer = StringIndexer(inputCol="label", outputCol="indexedLabel").fit(all_rows)
    if sorted(label_indexer.labels) != ["0.0", "1.0"]:
        raise SingleClassError(
            f"training input needs both labels 0.0 and 1.0, found {sorted(label_indexer.labels)}"
        )
    feature_indexer = VectorIndexer(
        inputCol="features",
        outputCol="indexedFeatures",
        maxCategories=params.max_categories,
        handleInvalid="keep",
    ).fit(all_rows)
    forest = RandomForestClassifier(
        labelCol="indexedLabel",
        featuresCol="indexedFeatures",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        seed=params.seed,
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predictedLabel", labels=label_indexer.labels
    )
    pipeline = Pipeline(stages=[label_indexer, feature_indexer, forest, decoder])
    return ChurnModel(pipeline.fit(as_ml_vectors(train_rows.select("features", "label"))))
