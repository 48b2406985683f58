"""Shared fixtures for the training-data operator tests."""

import pytest

from lexmast.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)
