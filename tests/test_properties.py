"""Randomised checks of the line parsers against plain-Python statements of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.tokens import TOKEN_PATTERN, WHITESPACE_CHARS
from quarry.operators import records as R
from tests.helpers import line_rows

SEPARATORS = st.sampled_from(list(WHITESPACE_CHARS) + [" ", " ", " "])
WORDS = st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                       blacklist_characters=list(WHITESPACE_CHARS)),
                max_size=6)
AGES = st.one_of(st.integers(-3_000_000_000, 3_000_000_000).map(str),
                 st.sampled_from(["+07", "031", "-0", "x", "1.5", "٣", "+", "-", "00000000000012"]))


def expected_user(line):
    tokens = re.findall(TOKEN_PATTERN.encode().decode("unicode_escape"), line)
    if len(tokens) < 3:
        return None
    age = tokens[1]
    if not re.fullmatch(r"[+-]?[0-9]+", age) or not -2**31 <= int(age) < 2**31:
        return None
    return tokens[0], int(age), tokens[2]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(WORDS, SEPARATORS, AGES, SEPARATORS, WORDS, SEPARATORS, WORDS),
                min_size=1, max_size=30))
def test_user_parsing_matches_the_rules(spark, parts):
    lines = ["".join(p) for p in parts]
    got = {r.line_id: (r.name, r.age, r.state)
           for r in R.load_users(line_rows(spark, lines)).collect()}
    want = {i + 1: expected_user(line) for i, line in enumerate(lines)}
    assert got == {k: v for k, v in want.items() if v is not None}
