import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from segmill.llm.batches import small_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_small_batches_do_not_split_texts(spark):
    def compute_text_lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    texts = spark.range(3, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 5_000_000).alias("text")
    )
    with small_batches(spark):
        batches = texts.mapInArrow(
            compute_text_lengths, "lengths array<long>"
        ).collect()
    assert [batch.lengths for batch in batches] == [[5_000_000]] * 3


def test_restores_session_settings_on_error(spark):
    with pytest.raises(ZeroDivisionError), small_batches(spark):
        raise ZeroDivisionError
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    with small_batches(session):
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == "16m"
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "16m"
