"""Tests that queries return empty results on empty input instead of failing."""

import pytest

from tests import awkward
from tests.compare import QUERIES, running_ahead

# These queries return one row per place or cell, even when there are no events.
PER_PLACE_QUERIES = {"place_event_history", "place_lookup_table"}


@pytest.fixture(scope="class")
def results(request, spark, tmp_path_factory):
    tables = awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)
    with running_ahead(request, spark, tables) as futures:
        yield futures


class TestEmptyTables:
    @pytest.mark.parametrize("name", sorted(QUERIES.keys() - PER_PLACE_QUERIES))
    def test_empty_input_returns_no_rows(self, results, name):
        assert len(results[name].result()) == 0
