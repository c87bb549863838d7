from __future__ import annotations

import pytest

# Text made up for the tests: odd spaces, symbols, accents, repeats and empty lines.
ODD_TEXTS = [
    None, "", " \t\n ", "word", "Two words", "a b c d", "été \U0001f600 naïve 中文",
    "same line\n\nsame line\n same line\nother # * |", "x " * 50, "one two three four five six seven eight nine " * 3,
    "\n".join(["alpha beta gamma delta"] * 9), "#### $$$ %% && ** || << >>", "\x1c\x85\x0b\x0c\rend",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, None if i % 3 else "en", f"s{i % 2}", None) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[7], rows[9], rows[10], (None, "no id at all but some words here", None, None, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
