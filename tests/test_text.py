from collections import Counter

import pytest
from conftest import lines_df

from tallyframe.functions.text import WHITESPACE
from tallyframe.operators import text


def words_of(spark, line):
    df = lines_df(spark, [line])
    return [r.word for r in text.tokenize(df).orderBy("word_pos").collect()]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("L'été naïve straße", ["l", "été", "naïve", "straße"]),
        ("a_b 3.14 x-y", ["a_b", "3", "14", "x", "y"]),
        ("cafés", ["cafe", "s"]),
        ("x² ½", ["x²", "½"]),
        ("你好 世界", ["你好", "世界"]),
        ("İstanbul", ["i", "stanbul"]),
        ("ΟΔΟΣ", ["οδος"]),
        ("zero​width soft­hyphen", ["zero", "width", "soft", "hyphen"]),
        ("", []),
        ("?!", []),
    ],
)
def test_token_cases(spark, line, expected):
    assert words_of(spark, line) == expected


def test_null_text_gives_no_word(spark):
    df = spark.createDataFrame([(1, "f", 1, None)], "line_id bigint, file_name string, line_no int, line string")
    assert text.tokenize(df).count() == 0


# Two small files, made up for the test.
SAMPLE = {
    "harbour.txt": ["Seven gulls watch the harbour,", "the harbour sleeps."],
    "market.txt": ["The market opens at seven"],
}


def test_two_short_files(spark):
    df = None
    for name, lines in SAMPLE.items():
        part = lines_df(spark, lines, name)
        df = part if df is None else df.unionByName(part)
    got = sorted((r.word, r.occurrences) for r in text.word_count(df).collect())
    assert got == [
        ("at", 1), ("gulls", 1), ("harbour", 2), ("market", 1), ("opens", 1),
        ("seven", 2), ("sleeps", 1), ("the", 3), ("watch", 1),
    ]


def test_word_count_matches_python_and_laws(spark):
    import re

    lines = ["The cat; the CAT's hat.", "", "   ", "naïve—NAÏVE x_1 ½", "The cat; the CAT's hat."]
    df = lines_df(spark, lines)
    got = {r.word: r.occurrences for r in text.word_count(df).collect()}
    want = Counter(w for line in lines for w in re.findall(r"\w+", line.lower()))
    assert got == dict(want)
    summary = text.corpus_summary(df).first()
    assert summary.tokens == sum(got.values())
    assert summary.distinct_words == len(got)
    assert summary.lines == 5 and summary.empty_lines == 2 and summary.files == 1


def test_corpus_summary_of_empty_input(spark):
    df = spark.createDataFrame([], "line_id bigint, file_name string, line_no int, line string")
    row = text.corpus_summary(df).first()
    assert tuple(row) == (0, 0, 0, 0, 0)


def test_top_words_breaks_ties_by_word(spark):
    df = lines_df(spark, ["b a c b a d"])
    got = [tuple(r) for r in text.top_words(text.word_count(df), 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_strip_lines_uses_unicode_white_space(spark):
    raw = ["\t a b 　\r", " ", "x​", ""]
    df = lines_df(spark, raw)
    got = [r.line for r in text.strip_lines(df).orderBy("line_id").collect()]
    assert got == [s.strip() for s in raw]
    assert "​" not in WHITESPACE


def test_per_file_counts_add_up(spark):
    df = lines_df(spark, ["a b", "a"], "one").unionByName(lines_df(spark, ["a b", "a"], "two copy"))
    per_file = text.word_count_per_file(df)
    total = {r.word: r.occurrences for r in text.word_count(df).collect()}
    summed = Counter()
    for r in per_file.collect():
        summed[r.word] += r.occurrences
    assert dict(summed) == total
    files = {r.word: (r.files, r.occurrences) for r in text.word_file_counts(df).collect()}
    assert files == {"a": (2, 4), "b": (2, 2)}


def test_merge_counts_adds_repeated_saved_keys(spark):
    saved = spark.createDataFrame([("a", 1), ("a", 2), ("z", 5)], "word string, occurrences bigint")
    new = spark.createDataFrame([("a", 10), ("b", 1)], "word string, occurrences bigint")
    got = {r.word: r.occurrences for r in text.merge_counts(saved, new, "word", "occurrences").collect()}
    assert got == {"a": 13, "b": 1, "z": 5}


def test_lines_of_two_inputs_are_put_together(spark):
    first, second = lines_df(spark, ["a", "", "a"], "1.txt"), lines_df(spark, ["a", " b\r"], "2.txt")
    # The second input has its columns in another order.
    both = text.concat_lines(first, second.select("line", "line_no", "file_name", "line_id"))
    found = sorted((r.file_name, r.line_no, r.line) for r in both.collect())
    assert found == [("1.txt", 1, "a"), ("1.txt", 2, ""), ("1.txt", 3, "a"), ("2.txt", 1, "a"), ("2.txt", 2, " b\r")]
