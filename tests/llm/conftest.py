import os

import pytest

#: The columns of ``documents`` and one more whose name the operators use themselves.
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, lang) rows."""

    def build(rows):
        full = [(i, t, *(rest or [None]), "made up", None if t is None else len(t), "x") for i, t, *rest in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that trip up careless code: NULL, empty, white space, controls, rare scripts."""
    return [
        None, "", " ", "\n\n", "a", "  two  spaces ", "tab\tand\x0bvertical\x0c\r\n", "don't we'll I'M",
        "Ünïcödé ẞ İ ΣΑΣ é é Ḣ̱", "数 漢字 かな 한글 العربية", "x" * 5000, "word " * 3000, "1234567890 ½ ² Ⅷ",
        " no break　", "\x1c\x1d\x85 separators", "▁low ▁▁ line", "👩‍👩‍👧 🎉🎉", "<|endoftext|> </s>", "***!!! ...",
    ]
