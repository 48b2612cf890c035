import os

import pyarrow.parquet as pq
import pytest

from wickline.session import configured


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return sorted(
        pq.read_table(os.path.join(data_dir, "documents.parquet")).to_pylist(),
        key=lambda row: row["doc_id"],
    )


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to three rows, so that documents, duplicates and ranges span batch boundaries."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Prevent adaptive query execution from coalescing small partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
