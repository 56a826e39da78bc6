import os

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.frames import BROADCAST_ROWS_KEY
from tallyhouse.llm.tokenizer import DEFAULT_FILE, ByteBpe
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_file()


@pytest.fixture(scope="session")
def encode():
    """Reference encoder that maps text to token IDs using the ``tokenizers`` library."""
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def nothing_is_small(spark, no_broadcast):
    """Force shuffle joins, as if every lookup table were too large to broadcast."""
    with settings(spark, {BROADCAST_ROWS_KEY: "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")
