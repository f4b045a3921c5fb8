import pyarrow.parquet as pq
import pytest

from reqsync.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def sample_documents(data_dir) -> list[dict]:
    """Return the sample documents sorted by doc_id."""
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
