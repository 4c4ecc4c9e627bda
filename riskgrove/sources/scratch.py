"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from riskgrove.sources.files import Files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskgrove-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted on application exit."""
    parent = get_checkpoint_dir(spark)
    return Files(spark, parent).new_folder(parent, prefix, temporary=True)


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage and preserving its partitioning."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def materialize(table: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet to enable column pruning and predicate pushdown."""
    spark = table.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
