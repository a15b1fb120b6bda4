import pytest


@pytest.fixture(scope="session")
def sample(data_root: str) -> str:
    return f"{data_root}/sf0.001"
