"""Factor model persistence: user factors, item factors and metadata, published atomically."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, zeroifnull

from ludorank.operators.model import FactorModel
from ludorank.sources.folders import Folder
from ludorank.sources.store import VersionedFolder
from ludorank.sources.tables import FACTOR_TABLES, MODEL_FOLDER, read_table

METADATA_FILE = "model.json"
USER_DICTIONARY_TABLE = "user_dictionary"


class InvalidModelError(ValueError):
    """A saved model lacks a factor table or metadata, or has vectors of the wrong length."""


@dataclass(frozen=True)
class SavedModel(FactorModel):
    """A loaded model with its `training` metadata and optional user `dictionary`."""

    training: dict[str, Any]
    dictionary: DataFrame | None

    def save(self, folder: Folder, **metadata: Any) -> None:
        """Save the model and its dictionary, merging `metadata` into its training metadata."""
        save_model(self, folder, dictionary=self.dictionary, **self.training | metadata)


def read_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Read the serving model from the user and item factor tables in `data_dir`."""
    return FactorModel.from_tables(
        *(read_table(spark, data_dir, name) for name in FACTOR_TABLES)
    )


def read_saved_model(
    spark: SparkSession, data_dir: str, out: Folder | None = None
) -> SavedModel:
    """Read the serving model and its saved artifacts, preferring any working copy in `out`."""
    for folder in filter(None, [out, Folder(spark, data_dir)]):
        if VersionedFolder(folder / MODEL_FOLDER).exists():
            return load_model(folder / MODEL_FOLDER)
    model = read_model(spark, data_dir)
    return SavedModel(model.users, model.items, model.rank, {}, None)


def save_model(
    model: FactorModel,
    folder: Folder,
    *,
    dictionary: DataFrame | None = None,
    **metadata: Any,
) -> None:
    """Atomically replace the model in `folder`, storing vectors as 32-bit floats.

    Pass the user `dictionary` whenever a reload could assign different user ids. Training
    `metadata` is written to the model's metadata file.
    """
    with VersionedFolder(folder).publish() as version_folder:
        for name, factors_df in zip(FACTOR_TABLES, (model.users, model.items)):
            float_factors_df = factors_df.withColumn(
                "features", col("features").cast("array<float>")
            )
            float_factors_df.write.parquet(f"{version_folder.path}/{name}")
        if dictionary is not None:
            dictionary.write.parquet(f"{version_folder.path}/{USER_DICTIONARY_TABLE}")
        version_folder.write_note(
            METADATA_FILE, json.dumps({"rank": model.rank} | metadata)
        )


def load_model(folder: Folder) -> SavedModel:
    """Load the latest model in `folder`, using only its saved files.

    Raises `InvalidModelError` if a factor table or the metadata file is missing, or if any vector's
    length differs from the recorded rank.
    """
    version_folder = Folder(folder.spark, VersionedFolder(folder).paths()[0])
    artifact_names = version_folder.names()
    if missing := [
        name for name in (*FACTOR_TABLES, METADATA_FILE) if name not in artifact_names
    ]:
        raise InvalidModelError(f"{version_folder.path} lacks {' and '.join(missing)}")
    metadata = json.loads(version_folder.read_note(METADATA_FILE))
    rank = metadata.pop("rank")

    def read_model_table(name: str) -> DataFrame:
        return folder.spark.read.parquet(f"{version_folder.path}/{name}")

    user_factors_df, item_factors_df = map(read_model_table, FACTOR_TABLES)
    vector_length = zeroifnull(array_size("features"))
    vectors_df = user_factors_df.select("features").union(
        item_factors_df.select("features")
    )
    min_length, max_length = vectors_df.agg(
        F.min(vector_length), F.max(vector_length)
    ).first()
    if max_length is not None and not min_length == max_length == rank:
        raise InvalidModelError(
            f"{version_folder.path} has rank {rank} but vectors of {min_length} to {max_length} entries"
        )
    dictionary = (
        read_model_table(USER_DICTIONARY_TABLE)
        if USER_DICTIONARY_TABLE in artifact_names
        else None
    )
    return SavedModel(user_factors_df, item_factors_df, rank, metadata, dictionary)
