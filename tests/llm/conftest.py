import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a sample dataset with enough labels to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
