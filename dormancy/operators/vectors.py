"""Model inputs: the fixed feature order, vectors, scaling and categorical maps."""

from __future__ import annotations

from pyspark.ml.feature import MinMaxScaler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eleven model features, in the order the model expects them.
MODEL_FEATURES = [
    "tMean",
    "tMax",
    "tVar",
    "fMean",
    "fMax",
    "fVar",
    "fSum",
    "fPeriodActive",
    "fDayActive",
    "tNearUseDiff",
    "tAliveTime",
]


def feature_array(columns: list[str] = MODEL_FEATURES) -> Column:
    """The given feature columns as one array of doubles, in order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def feature_vectors(labeled: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """``tdid``, ``features`` (an array of doubles in model order) and ``label``.

    Features are picked by name, so extra columns of the input are ignored.
    """
    return labeled.select("tdid", feature_array(columns).alias("features"), "label")


def as_ml_vectors(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace an array-of-doubles column by a dense ML vector column."""
    return df.withColumn(column, array_to_vector(F.col(column)))


def minmax_scaled_features(vectors: DataFrame) -> DataFrame:
    """Rescale every feature position to [0, 1] over all rows (0.5 when constant).

    The minimum and maximum per position come from one distributed summary
    pass; only those two small vectors reach the driver.
    """
    scaler = MinMaxScaler(inputCol="_vec", outputCol="_scaled")
    with_vec = vectors.withColumn("_vec", array_to_vector(F.col("features")))
    scaled = scaler.fit(with_vec).transform(with_vec)
    return scaled.select("tdid", vector_to_array(F.col("_scaled")).alias("features"), "label")


def categorical_feature_maps(
    vectors: DataFrame,
    names: list[str] = MODEL_FEATURES,
    max_categories: int = 4,
) -> DataFrame:
    """Features with at most ``max_categories`` distinct values, and each value's index.

    Value 0.0 gets index 0 when present; the other values follow in
    ascending order.  This is the encoding the forest's feature indexer uses.

    The maps come from one fit of the feature indexer over all rows.
    """
    data = vectors.select(array_to_vector(F.col("features")).alias("features"))
    schema = "feature STRING, value DOUBLE, category INT"
    if data.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=max_categories)
    maps = indexer.fit(data).categoryMaps
    rows = [(names[i], float(v), int(k)) for i, values in maps.items() for v, k in values.items()]
    return vectors.sparkSession.createDataFrame(rows, schema)
