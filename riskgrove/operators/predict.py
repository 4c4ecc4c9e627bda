"""Batch-score a DataFrame with a single model or with every model in a catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    posexplode,
    when,
)

from riskgrove.boosting.trees import Model
from riskgrove.functions import scoring
from riskgrove.functions.columns import all_finite, constant_array, require_columns
from riskgrove.sources.catalog import Catalog
from riskgrove.sources.tables import create_local_df


def class_names(model: Model) -> Column:
    """Return the model's classes as an array column with the training label's data type."""
    return constant_array(model.classes, model.class_type)


def filter_scorable_rows(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Keep the rows in which every feature used by the models is finite."""
    features = scoring.get_model_features(models)
    require_columns(df, features)
    return df.filter(all_finite(features))


def predict(df: DataFrame, model: Model) -> DataFrame:
    """Add `prediction` and per-class `probabilities`, both null unless all features are finite."""
    require_columns(df, model.features)
    prediction_struct = when(
        all_finite(model.features), scoring.predict_all_models([model])[0]
    )
    output_cols = {
        "prediction": get(class_names(model), "_scored.class_no"),
        "probabilities": col("_scored.probabilities"),
    }
    return (
        df.withColumn("_scored", prediction_struct)
        .withColumns(output_cols)
        .drop("_scored")
    )


def predict_per_class(df: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Return one row per scorable row and class, with `probability` and an `is_predicted` flag."""
    scored_df = filter_scorable_rows(df, [model]).select(
        *keep, inline(scoring.predict_all_models([model]))
    )
    exploded_probabilities = posexplode("probabilities").alias(
        "position", "probability"
    )
    return scored_df.select("*", exploded_probabilities).select(
        *keep,
        class_names(model)[col("position")].alias("class_name"),
        "probability",
        (col("position") == col("class_no")).alias("is_predicted"),
    )


def class_totals(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the scored and predicted row counts and the mean probability per model and class."""
    exploded_predictions = posexplode(scoring.predict_all_models(catalog.models)).alias(
        "model_no", "scored"
    )
    totals_df = (
        filter_scorable_rows(df, catalog.models)
        .select(exploded_predictions)
        .select("model_no", "scored.class_no", posexplode("scored.probabilities"))
        .groupBy("model_no", "pos")
        .agg(
            count("*").alias("row_count"),
            count_if(col("pos") == col("class_no")).alias("predicted_rows"),
            avg("col").alias("mean_probability"),
        )
    )
    classes_df = create_local_df(
        df.sparkSession,
        (
            (model_no, class_no, entry.model_id, str(name))
            for model_no, entry in enumerate(catalog)
            for class_no, name in enumerate(entry.model.classes)
        ),
        "model_no int, pos int, model_id bigint, class_name string",
    )
    joined_df = classes_df.join(totals_df, ["model_no", "pos"], "left").drop(
        "model_no", "pos"
    )
    return joined_df.fillna(0, ["row_count", "predicted_rows"])


def prediction_shift(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count predicted class transitions between the previous and latest version of each model."""
    version_pairs = [
        versions[-2:] for versions in catalog.by_name().values() if len(versions) > 1
    ]
    models = [entry.model for pair in version_pairs for entry in pair]
    transitions_df = (
        filter_scorable_rows(df, models)
        .select(scoring.predict_all_models(models)["class_no"].alias("classes"))
        .withColumn(
            "pair_no", explode(constant_array(range(len(version_pairs)), "int"))
        )
        .groupBy(
            "pair_no",
            expr("classes[2 * pair_no] AS old_class"),
            expr("classes[2 * pair_no + 1] AS new_class"),
        )
        .agg(count("*").alias("row_count"))
    )
    pair_metadata_df = create_local_df(
        df.sparkSession,
        (
            (
                pair_no,
                old.name,
                old.version,
                new.version,
                _class_names_as_strings(old.model),
                _class_names_as_strings(new.model),
            )
            for pair_no, (old, new) in enumerate(version_pairs)
        ),
        "pair_no int, model_name string, old_version int, new_version int, "
        "old_classes array<string>, new_classes array<string>",
    )
    # Safe to broadcast: `pair_metadata_df` has at most one row per model name in the catalog.
    return transitions_df.join(broadcast(pair_metadata_df), "pair_no").selectExpr(
        "model_name",
        "old_classes[old_class] AS old_prediction",
        "new_classes[new_class] AS new_prediction",
        "old_version",
        "new_version",
        "row_count",
        "row_count / sum(row_count) OVER (PARTITION BY pair_no) AS share",
    )


def _class_names_as_strings(model: Model) -> list[str]:
    return [str(name) for name in model.classes]
