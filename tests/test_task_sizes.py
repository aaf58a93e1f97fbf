"""How much a task reads of the raw tables and of shuffled rows."""

import pytest

from hemoflow.sources.tables import read_tables


@pytest.mark.parametrize("name, size", [("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"),
                                        ("spark.sql.files.maxPartitionBytes", "32m")])
def test_tasks_are_small_unless_the_session_has_sizes_of_its_own(spark, name, size):
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(name, "1m")
    for session in (fresh, own):
        read_tables(session, "unused")
    assert (fresh.conf.get(name), own.conf.get(name)) == (size, "1m")
