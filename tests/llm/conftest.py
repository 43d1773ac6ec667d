import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, fp long, words string, n_removed int"

PROSE = "The river was high in spring and the old bridge had to be closed for a week while the town waited."


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with other columns whose names operators use themselves."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", None, 0.5, 7, "x", None) for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls in every column, blank and very long texts, repeated rows and ids, characters of all lengths."""
    return make_docs([
        (1, None, None, None), (2, ""), (3, " \n\t \n"), (4, PROSE), (4, PROSE), (4, "another text under the same id"), (None, PROSE), (None, None),
        (5, "x" * 200_000), (6, (PROSE + "\n") * 800), (7, "▁ \u00a0 😀 \u0000 é\r\n\x0b"), (8, "!!! ??? 123"), (9, "one"),
    ])


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
