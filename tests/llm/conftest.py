"""Small documents that the tests of the corpus operators build themselves."""

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Documents from (doc_id, text) or (doc_id, text, source)."""

    def make(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0) for r in rows]
        return spark.createDataFrame(full, COLUMNS).withColumnsRenamed({"n_chars": "length"})

    return make
