"""What the forecast run needs to know about a kind of next-day model."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from motecast.forecasting.horizon import predict_holdout
from motecast.functions.literals import string_array_literal
from motecast.measures import GASES
from motecast.operators.features import MAX_WINDOW_ROWS
from motecast.operators.frames import aggregate, with_columns


class ModelKind(ABC):
    """Models that predict a series' next standardised value from its lags.

    A stored model is a row of ``device_id``, ``gas`` and the ``fields``. While it is attached to a
    series, it is the struct column ``model``.
    """

    name: str
    fields: Mapping[str, str]  # name -> type
    window_rows: str  # the number of earlier rows that ``model`` reads
    is_sound: str  # whether ``model`` is whole and finite

    @abstractmethod
    def fit(self, vectors: DataFrame, condition: str) -> DataFrame:
        """Train on the series that meet ``condition``, and return all of ``vectors`` with a ``model`` for those.

        ``vectors`` is read twice, so it should be cached or checkpointed.
        """

    @abstractmethod
    def prediction(self) -> Column:
        """The next standardised value, from ``model`` and the columns ``<feature>_lags``."""

    def held_out(self, fitted: DataFrame) -> DataFrame:
        """The ``holdout_predictions`` of long-enough series with their ``model``."""
        return predict_holdout(fitted, self.prediction())

    @property
    def schema(self) -> str:
        """The fields as DDL text."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    @property
    def is_usable(self) -> str:
        """Whether ``model`` is sound and has a window that its series can fill. Never null."""
        return f"({self.is_sound} AND {self.window_rows} BETWEEN 1 AND least({MAX_WINDOW_ROWS}, n_days - 1)) IS TRUE"

    def attach(self, series: DataFrame, models: DataFrame) -> DataFrame:
        """Give each series its ``model`` from stored rows, or null.

        The rows are grouped to at most seven per device, so the series stay partitioned as they are.
        """
        by_device = aggregate(
            models.where(f"array_contains({string_array_literal(GASES)}, gas)"),
            ["device_id"],
            f"map_from_entries(collect_list(struct(gas, struct({', '.join(self.fields)})))) AS models",
        )
        return with_columns(
            series.join(by_device, "device_id", "left"), model="models[gas]"
        ).drop("models")
