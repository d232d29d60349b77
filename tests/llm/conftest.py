import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up documents: an id and a text each."""
    def make(rows, **more):
        names = "".join(f", {k} {v}" for k, v in more.items())
        return spark.createDataFrame(rows, f"doc_id long, text string{names}")
    return make
