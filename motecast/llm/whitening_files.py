"""Save and load whitening models, so that later embeddings and search queries map to the same vector space."""

import numpy as np
from pyspark.sql import SparkSession

from motecast.llm.whitening import WhiteningModel
from motecast.sources.tables import create_small_df

# The sums are stored as strings because they can overflow every Spark numeric type.
_MODEL_SCHEMA = (
    "resolution bigint, n bigint, sums array<string>, components array<double>, variances array<double>, "
    "total_variance double"
)


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model losslessly to a new Parquet directory. Fails if the path already exists."""
    array_fields = (
        list(map(str, model.sums)),
        model.components.ravel().tolist(),
        model.variances.tolist(),
    )
    create_small_df(
        spark,
        [(model.resolution, model.n, *array_fields, float(model.total_variance))],
        _MODEL_SCHEMA,
    ).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``."""
    if (
        row := spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    ) is None or None in tuple(row):
        raise ValueError(f"{path} holds no whitening model")
    components = np.reshape(row.components, (len(row.variances), len(row.sums)))
    sums = tuple(map(int, row.sums))
    return WhiteningModel(
        row.resolution,
        row.n,
        sums,
        components,
        np.array(row.variances),
        row.total_variance,
    )
