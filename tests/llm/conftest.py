import pytest

from blotter.llm.vocabulary import BYTE_BPE_MODEL, PIECE_MODEL, get_tokenizer_path


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_model() -> str:
    return get_tokenizer_path(BYTE_BPE_MODEL)


@pytest.fixture(scope="session")
def samples(test_data) -> str:
    return str(test_data / "sf0.01")
