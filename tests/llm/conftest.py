import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def labelled_tables() -> str:
    """Path to a dataset with enough labelled documents to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Path to a dataset with enough pages per site for training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
