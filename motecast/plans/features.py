"""Plans for the daily time series and the feature engineering that turns them into model samples."""

from pyspark.sql import DataFrame, SparkSession

from motecast.operators import features, series
from motecast.plans.inputs import FleetInputs


def gas_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily table into one clipped series per device and gas."""
    return series.gas_series(FleetInputs(spark, data_dir).history)


def centred_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series for display using centred rolling means, with window widths based on its length."""
    return series.compute_centred_means(FleetInputs(spark, data_dir).history)


def trailing_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-row and 7-row trailing means of each series, with no look-ahead."""
    return series.compute_trailing_means(FleetInputs(spark, data_dir).history)


def feature_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and scale of each feature per series."""
    return features.get_feature_scalers(FleetInputs(spark, data_dir).vectors())


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and standardise the features of each series."""
    return features.build_model_features(FleetInputs(spark, data_dir).vectors())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's lag window size and the first day of its holdout set."""
    return features.compute_holdout_split(FleetInputs(spark, data_dir).days)


def lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples of lagged features with the next value as the target, assigned to the train or test split."""
    return features.lag_windows(FleetInputs(spark, data_dir).vectors())
