"""Train/test splitting and persistence of models and their holdout evaluations."""

import logging
from dataclasses import asdict, dataclass
from typing import Protocol, Self

from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, right, when

from provider_atlas.files import Folder

log = logging.getLogger(__name__)


def data_split() -> Column:
    """Return a deterministic 80/20 split: `test` for NPIs ending in 0 or 1, otherwise `train`."""
    return when(right("npi", lit(1)).isin("0", "1"), "test").otherwise("train")


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline scores on the test set. A score is None if the metric is undefined."""

    metric: str
    test_rows: int
    model: float | None
    baseline: float | None


class PersistableModel(Protocol):
    """A model that implements the Spark ML save/load interface."""

    def save(self, path: str) -> None: ...

    @classmethod
    def load(cls, path: str) -> Self: ...


class SavedModel:
    """A directory containing one fitted model and its evaluation. Neither is ever overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def save(self, model: PersistableModel) -> None:
        """Save the model."""
        model.save(self._folder.path_of("model"))

    def load[Model: PersistableModel](
        self, model_class: type[Model] = PipelineModel
    ) -> Model:
        """Load the saved model for scoring new data."""
        return model_class.load(self._folder.path_of("model"))

    def report(self, evaluation: Evaluation) -> None:
        """Log the evaluation and save it alongside the model."""
        log.info("The model at %s scored %s", self._folder.path, evaluation)
        self._folder.write_json("evaluation.json", asdict(evaluation))

    def evaluation(self) -> Evaluation:
        """Load the saved evaluation."""
        return Evaluation(**self._folder.read_json("evaluation.json"))
