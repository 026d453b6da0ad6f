import pytest


@pytest.fixture
def docs(spark):
    """Rows of (doc_id, text, lang, source, n_chars) from (doc_id, text) pairs, with a clashing extra column."""

    def make(rows, lang="en", source="s"):
        return spark.createDataFrame(
            [(i, t, lang, source, len(t or ""), "x") for i, t in rows],
            "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket string")

    return make
