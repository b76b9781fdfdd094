"""Model version management. Here ``data_dir`` is a single model's directory, which contains its ``versions``."""

import json

from pyspark.sql import DataFrame, SparkSession

from tickertone.models.store import ModelStore
from tickertone.sources.tables import create_literal_table


def model_versions(
    spark: SparkSession, data_dir: str, restore: int | None = None
) -> DataFrame:
    """List the published versions of the model in ``data_dir``, with training metadata as JSON in ``facts``.

    If ``restore`` is given, first roll back to that version by republishing it under a new version number.
    """
    store = ModelStore(spark, data_dir)
    if restore is not None:
        store.restore(restore)
    history = store.history()
    rows = [
        {
            "version": version,
            "is_current": version == len(history),
            "folder": folder,
            "facts": json.dumps(metadata),
        }
        for version, folder, metadata in history
    ]
    return create_literal_table(
        spark, "version int, is_current boolean, folder string, facts string", rows
    )
