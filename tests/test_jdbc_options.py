"""Option building of the JDBC connectors (no database is contacted)."""

from __future__ import annotations

import pytest

from padron.sources.jdbc import  slice_options


def test_slices():
    assert slice_options("id", 1, 1000, 8, 500) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "8", "fetchsize": "500",
    }
    assert slice_options() == {}
    with pytest.raises(ValueError):
        slice_options("id", num_partitions=4)
