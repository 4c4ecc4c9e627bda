"""Model persistence: a `trained_model` folder with JSON metadata and tree nodes in Parquet."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from riskgrove.boosting.trees import Model, trees_from_records
from riskgrove.sources.files import Files, generate_unique_name

MODEL_FOLDER = "trained_model"

_NODES_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "margin_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "node_value": pa.float64(),
        "row_count": pa.int64(),
    }
)


def has_model(spark: SparkSession, folder: str) -> bool:
    return Files(spark, folder).exists(f"{folder}/{MODEL_FOLDER}")


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write `<folder>/trained_model` atomically. An existing model is never overwritten."""
    if has_model(spark, folder):
        raise FileExistsError(f"{folder} already holds a saved model")
    metadata = {
        "features": model.features,
        "classes": model.classes,
        "class_type": model.class_type,
        "base_margins": model.base_margins,
        "learning_rate": model.learning_rate,
        "params": dict(model.params),
    }
    nodes_buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(list(model.node_records()), _NODES_SCHEMA), nodes_buffer
    )

    files = Files(spark, folder)
    staging_dir = f"{folder}/{generate_unique_name('_draft')}"
    files.create(f"{staging_dir}/nodes.parquet", nodes_buffer.getvalue().to_pybytes())
    files.create(f"{staging_dir}/model.json", json.dumps(metadata, indent=2).encode())
    files.rename(staging_dir, f"{folder}/{MODEL_FOLDER}")


def save_model_idempotent(spark: SparkSession, model: Model, folder: str) -> None:
    """Save the model unless an identical one is already there, so jobs can restart safely."""
    if not has_model(spark, folder) or load_model(spark, folder) != model:
        save_model(spark, model, folder)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the model written to `folder` by `save_model`."""
    if not has_model(spark, folder):
        raise FileNotFoundError(f"{folder} holds no saved model")
    files = Files(spark, folder)
    metadata = json.loads(files.read(f"{folder}/{MODEL_FOLDER}/model.json"))
    nodes_file = pq.ParquetFile(
        pa.BufferReader(files.read(f"{folder}/{MODEL_FOLDER}/nodes.parquet"))
    )
    return Model(
        features=tuple(metadata["features"]),
        classes=tuple(metadata["classes"]),
        base_margins=tuple(metadata["base_margins"]),
        learning_rate=metadata["learning_rate"],
        trees=trees_from_records(nodes_file.read().to_pylist(), metadata["features"]),
        class_type=metadata["class_type"],
        params=metadata["params"],
    )
