import pytest
from made_texts import SCHEMA, prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank and long texts, copies, a repeated row, and nulls in every column."""
    long = prose(1, 3000)
    rows = [(1, prose(2, 120), "en", "a", 9, "s", "r", 1), (2, prose(2, 120), "en", None, None, None, None, None),
            (3, None, None, "a", None, None, None, None), (4, "", "en", "b", 0, "s", "r", 1), (5, " \n\t", "en", "b", 3, "s", "r", 1),
            (6, long, "de", "b", 1, "s", "r", 1), (7, long + " tail", "de", "b", 1, "s", "r", 1),
            (8, "one", "en", "b", 3, "s", "r", 1), (8, "one", "en", "b", 3, "s", "r", 1), (8, prose(3, 60), "en", "b", 3, "s", "r", 1),
            (None, prose(4, 80), "en", "a", 3, "s", "r", 1), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
