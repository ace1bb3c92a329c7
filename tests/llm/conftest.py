import pytest

# Invented texts: nulls, blanks, repeats, odd spaces, one very long text.
PROSE = ("the quick fox ran over a hill and saw many small birds near one old house by the river "
         "while people walked home from work with bread milk and two red apples for their evening meal ")
TEXTS = [None, "", " \n\t ", "one", PROSE * 2, PROSE * 2, "Other " + PROSE, "x\u00a0y \u00e9\u00e8 \u65e5\u672c\n" * 3,
         PROSE.upper() * 3, " ".join(f"w{i}" for i in range(30_000))]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with repeated and null ids, and columns named like results."""
    rows = [(i, text, "s0" if i % 3 else None, f"own{i}") for i, text in enumerate(TEXTS)]
    rows += [rows[4], (None, "null id text", "s1", None), (None, None, None, None)]
    schema = "doc_id long, text string, source string, {} string"
    return lambda extra="kept": spark.createDataFrame(rows, schema.format(extra))


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs().limit(0)
