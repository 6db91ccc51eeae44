import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, document int, removed string"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts, with extra columns whose names operators use inside."""
    def build(texts):
        rows = [(i, t, None, f"host{i % 2}", len(t or ""), "x", 1, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return build


#: Null, empty and white-space texts, one word, and a very long text.
ODD = [None, "", " \t\n ", "word", "lorem ipsum " * 20_000]
