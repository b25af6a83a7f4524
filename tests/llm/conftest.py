"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

ENGLISH = "the quick brown fox jumps over the lazy dog and then the old man walks to the river with it"
GERMAN = "der schnelle braune fuchs springt und die alte frau geht mit dem kind nicht in den wald"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, very long, repeated and clean texts, with an extra column named like results."""
    long_text = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None),
            (4, ENGLISH, "en", "a"), (5, ENGLISH, "en", "b"), (6, GERMAN, "de", "b"),
            (7, long_text, "en", "c"), (8, "12 34", None, "c"), (8, "12 34", None, "c")]
    return spark.createDataFrame(
        [(i, t, lang, s, len(t or ""), 9.5) for i, t, lang, s in rows],
        "doc_id long, text string, lang string, source string, n_chars long, size double")
