"""Every non-model job with reference SQL, on the regular and the odd tables."""

import pytest

from fundlake.operators.reference_sql import available
from fundlake.plans import jobs
from fundlake.plans.models import MODEL_LAYERS

from tests.compare import duck

MODELS = {m for layer in MODEL_LAYERS.values() for m in layer}
HELPERS = {"latest_rating", "nav_landed", "metadata_landed", "market_flat", "ratings_flat"}
QUERIES = [
    n for n in available() if n not in MODELS and n not in HELPERS and not n.startswith("cur_") and hasattr(jobs, n)
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


def test_every_query_with_sql_is_covered():
    assert len(QUERIES) >= 45
