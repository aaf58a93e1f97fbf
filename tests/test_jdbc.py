"""The JDBC reader's key-range options (no database is contacted)."""

from hemoflow.sources.jdbc import partition_options


def test_partition_options_cover_the_key_range():
    assert partition_options(1, 1000, 64) == {"lowerBound": "1", "upperBound": "1001",
                                              "numPartitions": "64"}


def test_partition_options_never_exceed_the_keys():
    assert partition_options(5, 7, 64)["numPartitions"] == "3"
