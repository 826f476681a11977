import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table; rows are (doc_id, text) pairs."""

    def build(*rows):
        return spark.createDataFrame(
            [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    return build
