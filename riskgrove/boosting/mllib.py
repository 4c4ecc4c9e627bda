"""Train MLlib boosted trees as a `Model` that can be saved, registered and scored like any other.

MLlib's algorithm differs: it has no base margin, applies no shrinkage to the first tree and uses
means instead of Newton steps for leaf values. Accuracy is similar, but the probabilities differ.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskgrove.boosting.params import Params
from riskgrove.boosting.trees import Model, Node, Tree
from riskgrove.operators.features import (
    assemble_features,
    validate_training_schema,
    validate_training_data,
)
from riskgrove.sources.scratch import create_scratch_folder
from riskgrove.sources.tables import collect_bounded


def fit_with_mllib(
    table: DataFrame, features: Sequence[str], label: str, params: Params = Params()
) -> Model:
    """Fit `GBTClassifier` on a label with exactly two classes. `params.method` is ignored."""
    validate_training_schema(table, features, label)
    failed_check = (
        validate_training_data(table, features, label)
        .filter("NOT passes OR class_count > 2")
        .first()
    )
    if failed_check is not None:
        raise ValueError(
            f"MLlib needs finite features and two classes: see {failed_check.column_name!r}"
        )
    assembled_df = assemble_features(table, features, label)
    classes = tuple(assembled_df.select(F.min("label"), F.max("label")).first())
    train_df = assembled_df.select(
        (col("label") == classes[1]).cast("double").alias("label"),
        array_to_vector(col("features")).alias("features"),
    )
    gbt_model = GBTClassifier(
        maxIter=params.n_estimators,
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        seed=0,
    ).fit(train_df)

    # Saving the model is the only way to read its tree nodes through the public API.
    model_path = f"{create_scratch_folder(table.sparkSession, 'mllib')}/model"
    gbt_model.save(model_path)
    nodes_df = table.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    records = collect_bounded(nodes_df, gbt_model.totalNumNodes, "tree nodes")
    nodes = {(record["treeID"], record["id"]): record for record in records}

    def convert_subtree(
        tree_id: int, mllib_node_id: int, node_id: int, scale: float
    ) -> Tree:
        record = nodes[tree_id, mllib_node_id]
        value = scale * record["prediction"]
        split = record["split"]
        if record["leftChild"] < 0:
            return {node_id: Node(value, rows=record["rawCount"])}
        threshold = split["leftCategoriesOrThreshold"][0]
        return {
            node_id: Node(value, split["featureIndex"], threshold, record["rawCount"]),
            **convert_subtree(tree_id, record["leftChild"], 2 * node_id, scale),
            **convert_subtree(tree_id, record["rightChild"], 2 * node_id + 1, scale),
        }

    # MLlib's probability is the sigmoid of twice the weighted sum of its trees.
    scales = [2 * weight / params.learning_rate for weight in gbt_model.treeWeights]
    return Model(
        features=tuple(features),
        classes=classes,
        base_margins=(0.0,),
        learning_rate=params.learning_rate,
        trees=tuple(
            convert_subtree(tree_id, 0, 1, scale)
            for tree_id, scale in enumerate(scales)
        ),
        class_type=table.schema[label].dataType.simpleString(),
        params={**asdict(params), "method": "mllib"},
    )
