import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` pairs, with a column whose name may clash."""
    def make(rows, folder=None):
        full = [(i, t, "en", None if n % 3 else "s", None) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, DOCUMENTS)
    return make


@pytest.fixture
def tables(tmp_path):
    """Writes DataFrames as a folder of input tables."""
    def write(**frames):
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
