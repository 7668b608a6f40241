"""Persist a stream's model or schema on first start and reuse it across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession

from tablelab.models.linear import LinearModel
from tablelab.models.store import has_document, load_document, save_document
from tablelab.sources.inference import InferredSchema
from tablelab.streaming.sinks import Sink


def load_or_fit_model(
    spark: SparkSession, sink: Sink, fit_model: Callable[[], LinearModel]
) -> LinearModel:
    """Load the model from the sink's folder, fitting and saving it first if it is missing."""
    path = f"{sink.folder}/model"
    if not has_document(spark, path):
        fit_model().save(spark, path)
    return LinearModel.load(spark, path)


def load_or_infer_schema(
    spark: SparkSession, sink: Sink, infer_schema: Callable[[], InferredSchema]
) -> InferredSchema:
    """Load the schema from the sink's folder, inferring and saving it first if it is missing."""
    path = f"{sink.folder}/schema"
    if not has_document(spark, path):
        schema = infer_schema()
        if not schema.names:
            raise ValueError(
                "A stream cannot start before a file with a header has arrived."
            )
        save_document(spark, path, asdict(schema))
    return InferredSchema(**load_document(spark, path))
