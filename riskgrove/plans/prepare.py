"""Split raw account exports into train and test datasets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from riskgrove.operators.split import DEFAULT_SEED, train_test_split
from riskgrove.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from riskgrove.schema import ACCOUNT_COLUMNS, KEY, TrainingColumns
from riskgrove.sources.csv_read import CsvFiles
from riskgrove.sources.csv_write import read_written_csv, write_csv
from riskgrove.sources.runs import RunRecord
from riskgrove.sources.scratch import materialize


def prepare(
    workspace: Workspace,
    run_id: int,
    source_files: CsvFiles,
    train_path: str,
    test_path: str,
    test_train_ratio: float = 0.25,
    seed: int = DEFAULT_SEED,
    columns: TrainingColumns = ACCOUNT_COLUMNS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Randomly split the exports into train and test CSV folders, omitting the key column.

    `test_train_ratio` is the fraction of all rows assigned to the test set. Malformed lines go to
    the run's quarantine; rows with missing values are kept for the training step to validate. The
    run is recorded last, so a recorded run has complete outputs. A rerun overwrites them.

    Returns the rows read back from both folders, with a `split` column.
    """
    with workspace.recording("prepare", experiment, run_id) as records:
        is_malformed = isnotnull("fault")
        parsed_df = source_files.numeric_lines(columns.headers, KEY)
        lines_df = materialize(
            parsed_df.withColumn("line", when(is_malformed, col("line")))
        )
        metadata_cols = [*source_files.file_key, "line_no", "fault", "line"]
        malformed_df = (
            lines_df.filter(is_malformed)
            .select(metadata_cols)
            .withColumnRenamed("fault", "reason")
        )
        workspace.quarantine(run_id).replace(malformed_df)

        valid_df = lines_df.filter(~is_malformed).drop(*metadata_cols)
        split = train_test_split(valid_df, test_train_ratio, seed)
        write_csv(split.train, train_path, columns.headers)
        write_csv(split.test, test_path, columns.headers)

        metrics = {
            "num_samples": split.train_rows + split.test_rows,
            "num_features": len(columns.features),
            "train_rows": split.train_rows,
            "test_rows": split.test_rows,
        }
        params = {"test_train_ratio": test_train_ratio, "seed": seed}
        records.append(RunRecord(run_id, params, metrics))

    train_df, test_df = (
        read_written_csv(
            workspace.spark, path, valid_df.schema, columns.headers
        ).select(lit(split_name).alias("split"), "*")
        for split_name, path in (("train", train_path), ("test", test_path))
    )
    return train_df.unionByName(test_df)
