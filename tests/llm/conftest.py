import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) rows, with extra columns
    whose names clash with ones that operators use inside."""

    def build(rows):
        full = [(i, t, "en", None if k % 3 == 2 else f"src{k % 3}", k, "x") for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, key long, size string"
        )

    return build
