import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) pairs, with sources in turn."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(rows)],
            "doc_id long, text string, lang string, source string, n_chars int")
    return build
