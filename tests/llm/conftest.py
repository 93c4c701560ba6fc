import pytest

from cohortloom.llm.exchange import BLOCK_BYTES
from tests.support import session_settings


@pytest.fixture(params=["usual", "as if huge"])
def any_scale(request, spark):
    """Run a test with default limits, then with low ones that force many blocks, waves and tiles and no broadcasts."""
    if request.param == "usual":
        yield
        return
    request.getfixturevalue("as_if_huge")
    with session_settings(spark, {BLOCK_BYTES: "30000"}):
        yield
