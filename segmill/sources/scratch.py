"""Storage for intermediate tables.

They are written under ``spark.checkpoint.dir`` rather than cached, so executor loss never triggers
recomputation from the ledger, and downstream steps get column pruning and accurate size statistics.
"""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmill.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that lasts until the session or the enclosing ``scratch_scope`` ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in a long-lived session.

    Results must be saved or collected before the block ends.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of settings or fitted parameters, embedded in the plan to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], schema.names), schema
    )
