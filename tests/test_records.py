"""Parsing, validation and rendering of user and activity lines."""

import pytest

from quarry.operators import records as R
from tests.helpers import line_rows


def test_whitespace_fields_and_ages(spark):
    # Made-up user lines for the test.
    lines = ["ada\t31\tCA", "bo  +07 NY extra", "  cy　28　CA  ", "dee x 5 WA",
             "neg -0 TX", "min -2147483648 TX", "zero 031 TX"]
    users = R.load_users(line_rows(spark, lines)).orderBy("line_id").collect()
    assert [(u.name, u.age, u.state) for u in users] == [
        ("ada", 31, "CA"), ("bo", 7, "NY"), ("cy", 28, "CA"), ("dee x", 5, "WA"),
        ("neg", 0, "TX"), ("min", -2147483648, "TX"), ("zero", 31, "TX")]


def test_rejected_user_lines_have_first_reason(spark):
    lines = [None, "", "   ", "ada 31", "ada x CA", "ada 1.5 CA", "ada 2147483648 CA",
             "ada ٣ CA", "ok 1 CA"]
    rejected = {r.line_id: r.reason for r in R.validate_user_lines(line_rows(spark, lines)).collect()}
    assert rejected == {1: "null", 2: "too_few_fields", 3: "too_few_fields", 4: "too_few_fields",
                        5: "bad_age", 6: "bad_age", 7: "bad_age", 8: "bad_age"}


@pytest.mark.parametrize("bad", ["", "ada 31", "ada x CA", "ada 1.5 CA", "ada 2147483648 CA"])
def test_strict_load_fails_even_for_names_only(spark, bad):
    df = R.load_users(line_rows(spark, ["ok 1 CA", bad]), strict=True).select("name")
    with pytest.raises(Exception, match="malformed user line"):
        df.collect()


def test_every_line_is_loaded_or_rejected(spark, odd_dir):
    from quarry.sources.tables import read_table
    lines = read_table(spark, odd_dir, "user_lines")
    loaded = R.load_users(lines).count()
    rejected = R.validate_user_lines(lines).count()
    assert loaded + rejected == lines.count()


def test_activity_lines_keep_address_unchecked(spark):
    lines = ["ada login 10.0.0.1", "bo view -", "cy\tclick\tnot-an-ip extra", "short line", None]
    logs = R.load_user_logs(line_rows(spark, lines)).orderBy("line_id").collect()
    assert [(r.name, r.event, r.ip_address) for r in logs] == [
        ("ada", "login", "10.0.0.1"), ("bo", "view", "-"), ("cy", "click", "not-an-ip")]
    reasons = sorted(r.reason for r in R.validate_activity_lines(line_rows(spark, lines)).collect())
    assert reasons == ["null", "too_few_fields"]


def test_normalized_records(spark):
    users = R.load_users(line_rows(spark, ["bo  +07 NY extra", "al -0 CA"]))
    assert sorted(r.record for r in R.normalize_users(users).collect()) == [
        "al\t0\tCA", "bo\t7\tNY"]


def test_filter_equals_is_case_sensitive(spark):
    users = R.load_users(line_rows(spark, ["a 1 CA", "b 2 ca", "c 3 Ca", "a 4 CA"]))
    assert sorted(r.name for r in R.filter_equals(users).collect()) == ["a", "a"]


def test_tokenizer_agrees_with_the_whitespace_regex(spark):
    import re

    from quarry.functions.tokens import TOKEN_PATTERN, WHITESPACE_CHARS, whitespace_tokens
    # Made-up lines mixing every separator with the no-break spaces that are not separators.
    samples = [f"a{c}b" for c in WHITESPACE_CHARS] + [
        "x y z", " lead", "trail ", "  ", "", "one", "é　ü ß"]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r.t for r in df.select(whitespace_tokens("line").alias("t")).collect()]
    java_class = TOKEN_PATTERN.encode().decode("unicode_escape")
    assert got == [re.findall(java_class, s) for s in samples]
