"""Saved models in versions that appear whole or not at all.

A training run writes everything that predictions need (weights, vocabulary, settings)
into a folder of its own and then publishes it with one small file.  Readers take the
latest published version, so they never see a half-written model, nor one model's
weights with another's vocabulary.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tessera.session import list_names, write_marker

PUBLISHED = "published"


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``root``, then make it the latest version.  Returns the folder."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(root, version)
    write(folder)
    write_marker(spark, os.path.join(root, PUBLISHED, version))
    return folder


def latest(spark: SparkSession, root: str) -> str | None:
    """The folder of the version published last, or None."""
    versions = [name for name in list_names(spark, os.path.join(root, PUBLISHED)) if not name.startswith(".")]
    return os.path.join(root, max(versions)) if versions else None
