import pyarrow.parquet as pq
import pytest

from tests.streaming.landing import LandingDirectory


@pytest.fixture
def log(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "log")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(scope="session")
def feed_pieces(odd_dir):
    """Return the edge-case feed in arrival order, split so late, duplicate and corrected messages span batches."""
    messages = pq.read_table(f"{odd_dir}/feed_messages.parquet").sort_by("seq")
    return [messages[:150], messages[150:460], messages[460:]]
