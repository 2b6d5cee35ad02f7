import os

import pytest

from seasonkeep.llm.queries import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_tokenizer()
