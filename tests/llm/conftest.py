from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
