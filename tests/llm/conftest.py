import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, copies int, key string, group string"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows.

    Three more columns have names that operators use inside.
    """

    def build(rows):
        filled = [(*row, *[None] * (4 - len(row)), 7, "mine", "mine") for row in rows]
        return spark.createDataFrame(filled, COLUMNS)

    return build
