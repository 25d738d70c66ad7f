import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Rows made up for the tests: nulls, blanks, ties, repeated rows and a very long text.
ODD_ROWS = [
    (1, None, "en", "a", None), (2, "", "en", "a", 0), (3, " \n\t ", None, None, 4),
    (4, "One two three four five six", "en", "a", 27), (4, "One two three four five six", "en", "a", 27),
    (None, "no id at all here", "en", "b", 17), (5, "Ünï çödé — 東京 \U0001f600 password = hunter2hunter2", "en", "b", 40),
    (6, "word " * 60_000, "en", "a", 300_000), (7, "x", "en", "a", 1),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with columns whose names clash with what the operators add."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ODD_ROWS, SCHEMA)
    for name in ("copy", "blob", "findings", "removed", "leaks", "toxicity", "row", "h1"):
        docs = docs.withColumn(name, F.lit("kept"))
    return docs


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
