import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table by name as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{sample_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample("documents")}
