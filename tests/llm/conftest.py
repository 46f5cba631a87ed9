"""Shared fixtures and settings for the corpus operator tests."""

import pytest
from hypothesis import settings

from tests.llm.corpora import make_clean_rows, make_dirty_rows
from tests.settings import override_settings

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def spark(spark):
    """Yield the shared session with few shuffle partitions, since the test corpora are small."""
    with override_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(
    params=[make_clean_rows, make_dirty_rows, list], ids=["tidy", "untidy", "empty"]
)
def rows(request):
    """Return `(doc_id, text)` rows. The clean rows exercise the query plans for large inputs."""
    if request.param is make_clean_rows:
        request.getfixturevalue("as_if_large")
    return request.param()
