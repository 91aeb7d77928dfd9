import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_wallet: str) -> str:
    """Return the wallet folder, which also holds 1,000 documents with labels, embeddings and conversations."""
    return sample_wallet
