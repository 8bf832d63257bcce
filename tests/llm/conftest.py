import pytest

TEXT = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"


@pytest.fixture
def documents(spark):
    """Builds a document table from texts; the two last columns clash with names used inside the operators."""
    def build(texts, langs=None, sources=None):
        rows = [(i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, "a"), None, "x", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, TEXT)
    return build
