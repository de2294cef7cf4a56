import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def documents(spark):
    """Makes a documents table of texts, or of (doc_id, text) pairs; all made up for the tests."""
    def make(*rows, lang="en", source="web"):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, text, lang, source, len(text or "")) for i, text in pairs], COLUMNS)

    return make
