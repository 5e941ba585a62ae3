import os

import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions, since these tests repeatedly shuffle only a few hundred rows."""
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the block size and fan-out so even a small corpus exceeds one shuffle's fan-out."""
    monkeypatch.setattr("groundstop.llm.blocks._SMALLEST_BLOCK_BYTES", 2000)
    monkeypatch.setattr("groundstop.llm.packets.FAN_OUT", 3)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of the vocabulary files")
    return os.environ["TOKENIZER_DIR"]
