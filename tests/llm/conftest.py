import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Documents of given texts, numbered from 0; made up for the tests."""

    def build(texts, sources=None):
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long, repeated, non-ASCII and control characters."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    return [None, "", " \n\t", long, long, "one two", "one two", "ÉTÉ à la plage 😀", "a\x1cb \x00 c", "same " * 500, "x" * 3000]
