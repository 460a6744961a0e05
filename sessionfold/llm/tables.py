"""Reading tables and settling intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.conf import new_run_dir


# What a Python task is handed at once. Without this bound it is 10,000 rows, however long.
BATCH_BYTES = 8 << 20


def bound_batches(df: DataFrame) -> DataFrame:
    """The same rows; Python functions of this session get them in batches of bounded size."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files, not a new
    run of everything before. The files stay until the cluster clears its
    checkpoint folder, because later readers need them.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_fold(doc_id, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
