"""Cutting a long computation into stored stages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from trackerlake.sources.tables import checkpoint_root


def stored_stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    What follows starts from the files: plans stay short however many rounds a
    loop takes, and a lost executor costs nothing that came before.
    """
    folder = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
