import pytest

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def corpus(table):
    """Return a factory that builds documents from (id, text) rows, adding columns whose names collide with operator internals."""

    def build_documents(rows):
        documents_df = table("doc_id long, text string", *rows).repartition(3)
        conflicting_columns = (
            f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES
        )
        return documents_df.selectExpr(
            "*",
            "IF(doc_id % 3 = 0, 'web', NULL) AS source",
            "string(NULL) AS lang",
            *conflicting_columns,
        )

    return build_documents


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return str(data_folder / "sf0.001")
