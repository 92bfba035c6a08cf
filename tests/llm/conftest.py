import random

import pytest

from tests.llm.corpus import write_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def table_sets(sample_root, tmp_path_factory) -> dict[str, str]:
    """Return corpus directories by name: sample data, edge cases and empty tables."""
    return {
        "sample": str(sample_root / "sf0.01"),
        "awkward": write_edge_case_corpus(tmp_path_factory.mktemp("awkward_corpus")),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture
def rng() -> random.Random:
    return random.Random(0)
