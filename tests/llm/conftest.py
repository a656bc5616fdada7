import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small ``documents`` table from (doc_id, text) rows; an extra column clashes with a result column."""
    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
        return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "x") for i, t in rows], schema)
    return build
