"""Save and load fitted parameters as JSON documents on any file system Spark can write to."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tablelab.frames import create_local_dataframe
from tablelab.sources.files import list_folder


def has_document(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is non-empty, ignoring hidden files left by an interrupted save."""
    return any(not name.startswith(("_", ".")) for name in list_folder(spark, path))


def save_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write ``document`` to the directory ``path``, raising if it already contains data."""
    if has_document(spark, path):
        raise FileExistsError(f"{path} is not empty and will not be overwritten.")
    create_local_dataframe(spark, [(json.dumps(document),)], "value string").write.mode(
        "append"
    ).text(path)


def load_document(spark: SparkSession, path: str) -> dict:
    """Load a document written by ``save_document``."""
    if not has_document(spark, path):
        raise FileNotFoundError(f"Nothing has been saved at {path}.")
    return json.loads(spark.read.text(path).first().value)
