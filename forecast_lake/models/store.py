"""Versioned model storage. Each training run adds a ``version=<n>`` folder, which is never overwritten."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from forecast_lake.sinks.folders import Folder

ModelType = TypeVar("ModelType", bound=MLReadable)

_UNTRAINED = "untrained"


def save_model(spark: SparkSession, model: MLWritable | None, path: str) -> None:
    """Publish ``model`` as the latest version under ``path``. None marks it as untrained (insufficient data)."""
    folder = Folder(spark, path)
    with folder.draft() as staging_dir:
        if model is None:
            folder.make(f"{staging_dir}/{_UNTRAINED}")
        else:
            model.write().save(folder.locate(staging_dir))
        folder.rename(staging_dir, f"version={max(folder.versions(), default=-1) + 1}")


def load_model(
    spark: SparkSession, model_type: type[ModelType], path: str
) -> ModelType | None:
    """Load the latest model under ``path``, or return None if that version is untrained."""
    folder = Folder(spark, path)
    return (
        model_type.load(folder.locate(f"version={folder.versions()[-1]}"))
        if is_trained(spark, path)
        else None
    )


def is_trained(spark: SparkSession, path: str) -> bool:
    """Return whether the latest version under ``path`` contains a trained model."""
    folder = Folder(spark, path)
    return not folder.exists(f"version={folder.versions()[-1]}/{_UNTRAINED}")
