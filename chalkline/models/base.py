"""The ``Model`` and ``Estimator`` interfaces used by validation and jobs, plus model persistence."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chalkline.models.inputs import Inputs
from chalkline.sources.sinks import list_completed_folders, literal_path


class Model(ABC):
    """A fitted model."""

    _kinds: ClassVar[dict[str, type[Model]]] = {}

    def __init_subclass__(cls) -> None:
        Model._kinds[cls.__name__] = cls

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, probability or margin as the column ``output_col``."""

    @abstractmethod
    def write_parts(self, path: str) -> dict[str, Any]:
        """Write the model's tables under ``path`` and return its remaining state as JSON-serializable values."""

    @classmethod
    @abstractmethod
    def read_parts(
        cls, spark: SparkSession, path: str, settings: dict[str, Any]
    ) -> Model:
        """Reconstruct a model from the tables and settings produced by ``write_parts``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path``.

        Its tables go to a new directory, and a new manifest version pointing to it is written last, so an
        interrupted save leaves the previous model intact.
        """
        parts_dir = f"parts-{uuid.uuid4().hex}"
        settings = self.write_parts(f"{path}/{parts_dir}")
        manifest = json.dumps(
            {"kind": type(self).__name__, "parts": parts_dir, "settings": settings}
        )
        manifest_dir = f"{path}/manifests/{max(_list_manifest_versions(spark, path), default=0) + 1}"
        spark.range(1, numPartitions=1).select(lit(manifest)).write.mode(
            "overwrite"
        ).text(manifest_dir)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists under ``path``."""
        return bool(_list_manifest_versions(spark, path))

    @staticmethod
    def load(spark: SparkSession, path: str) -> Model:
        """Load the latest model saved under ``path`` as the subclass named in its manifest."""
        if not (versions := _list_manifest_versions(spark, path)):
            raise FileNotFoundError(f"No complete model is stored under {path}.")
        manifest = json.loads(
            spark.read.text(f"{literal_path(path)}/manifests/{max(versions)}")
            .first()
            .value
        )
        return Model._kinds[manifest["kind"]].read_parts(
            spark, f"{path}/{manifest['parts']}", manifest["settings"]
        )


def _list_manifest_versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name) for name in list_completed_folders(spark, f"{path}/manifests")]


class Untrained(Model):
    """Placeholder model returned when the training set is empty. ``predict`` returns an empty DataFrame."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.limit(0).withColumn(output_col, lit(None).cast("double"))

    def write_parts(self, path: str) -> dict[str, Any]:
        return {}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, path: str, settings: dict[str, Any]
    ) -> Model:
        return cls()


class Estimator(Protocol):
    """An algorithm that fits a model for a prediction task."""

    @property
    def inputs(self) -> Inputs:
        """The features and label that define the task."""

    @property
    def threshold(self) -> float | None:
        """For a classifier, the score above which it predicts a win; ``None`` for a regressor."""

    def fit(self, df: DataFrame) -> Model:
        """Fit a model on all rows of ``df``, which may be scanned multiple times."""
