"""Train, save and apply the model that predicts a liquidity breach one minute ahead."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.time import instant
from tickwarden.plans.models import (
    BREACH_LOOKBACK,
    build_breach_examples,
    predict_breach_probabilities,
    train_breach_model,
)
from tickwarden.sources.folders import Folder
from tickwarden.sources.tables import Table
from tickwarden.sources.warehouse import Warehouse

_SAVED = "_SAVED"


def train(examples: DataFrame, warehouse: Warehouse) -> LogisticRegressionModel:
    """Fit the model and save it to the warehouse as a new version, keeping earlier versions."""
    model_folder = _get_model_folder(warehouse)
    version_folder = model_folder.child(
        f"{max(map(int, model_folder.names()), default=0) + 1:06d}"
    )
    model = train_breach_model(examples)
    model.save(version_folder.path)
    version_folder.mark(_SAVED)
    return model


def score(features: Table, warehouse: Warehouse, start: int | None = None) -> DataFrame:
    """Predict breach probabilities for rows at or after ``start`` using the latest saved model."""
    if start is None:
        examples = build_breach_examples(features.read())
    else:
        features_with_lookback = features.read(start - BREACH_LOOKBACK)
        examples = build_breach_examples(features_with_lookback).filter(
            F.col("ts") >= instant(start)
        )
    model_folder = _get_model_folder(warehouse)
    for version_folder in map(model_folder.child, reversed(model_folder.names())):
        if version_folder.holds(_SAVED):
            return predict_breach_probabilities(
                examples, LogisticRegressionModel.load(version_folder.path)
            )
    raise FileNotFoundError(f"No model has been saved under {model_folder.path}")


def _get_model_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/models/breach_warning")
