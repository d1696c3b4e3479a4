import os

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from tallyframe.sources import cells
from tallyframe.operators import graph
from tallyframe.sources.cells import cell_problems, read_matrix
from tallyframe.sources.edges import read_edges
from tallyframe.sources.keyed import parse_saved_counts, read_counts_text, read_keyed, write_keyed
from tallyframe.sources.lines import read_lines, write_lines


def test_text_round_trip_and_refusal(spark, scratch):
    raw = ["a\tb", "", "  x  ", "trailing\r", "mid\rdle", "naïve 你好"]
    df = lines_df(spark, raw)
    out = os.path.join(scratch, "lines")
    write_lines(df, out, single_file=True)
    back = sorted(r.line for r in read_lines(spark, out).collect())
    assert back == sorted(s[:-1] if s.endswith("\r") else s for s in raw)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    with pytest.raises(FileExistsError):
        write_lines(df, out)
    write_lines(df, out, replace=True)
    again = read_lines(spark, out)
    with pytest.raises(ValueError):
        write_lines(again, os.path.join(out), replace=True)


def test_replacing_keeps_the_earlier_output_under_another_name(spark, scratch):
    # A folder that another process wrote, and an input whose name needs escaping.
    earlier = os.path.join(scratch, "out")
    os.makedirs(earlier)
    with open(os.path.join(earlier, "notes.txt"), "w") as file:
        file.write("earlier")
    source = os.path.join(scratch, "in put (1)")
    write_lines(lines_df(spark, ["x"]), source)
    write_lines(read_lines(spark, source), earlier, replace=True)
    assert [r.line for r in read_lines(spark, earlier).collect()] == ["x"]
    (kept,) = [name for name in os.listdir(scratch) if name.startswith("out-replaced-")]
    assert open(os.path.join(scratch, kept, "notes.txt")).read() == "earlier"
    with pytest.raises(ValueError):
        write_lines(read_lines(spark, source), source, replace=True)


def test_keyed_round_trip(spark, scratch):
    counts = graph.follower_counts(read_edges(lines_df(spark, ["1 2", "1 3", "0123 1"])))
    out = os.path.join(scratch, "counts")
    write_keyed(counts, out, ["user_id"], "followers")
    text = sorted(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert all(line.count("\t") == 1 for chunk in text for line in chunk.splitlines())
    back = sorted(tuple(r) for r in read_counts_text(spark, out, "user_id", "followers").collect())
    assert back == sorted(tuple(r) for r in counts.collect())


def test_saved_line_rules(spark):
    # Saved output lines, some deliberately malformed, made up for the test.
    raw = ["u1\t3", " u2\t 4 \r", "u3 5", "", "u4\t-1", "u5\t1\t2", "\t7", "u6\tx", "u1\t2"]
    df = lines_df(spark, raw).withColumn("job", F.lit("follower_counts"))
    parsed = {r.line: (r.valid, r.key, r["count"]) for r in parse_saved_counts(df).collect()}
    assert parsed["u1\t3"] == (True, "u1", 3)
    assert parsed[" u2\t 4 \r"] == (True, "u2", 4)
    for bad in ["u3 5", "", "u4\t-1", "u5\t1\t2", "\t7", "u6\tx"]:
        assert parsed[bad][0] is False
    keyed = read_keyed(lines_df(spark, ["3,4\t 1.0", "3\t1"]).withColumn("job", F.lit("partial_products")))
    assert sorted((r.key_1, r.key_2 or "", r.value) for r in keyed.collect()) == [("3", "", "1"), ("3", "4", "1.0")]


def test_record_is_whole_or_absent(spark, scratch):
    from tallyframe.session import read_marker, write_marker

    path = os.path.join(scratch, "_COMPLETE")
    open(path, "w").close()  # as a process leaves it that stops while creating the file
    assert read_marker(spark, path) is None
    write_marker(spark, path, "attempt-1")
    assert read_marker(spark, path) == "attempt-1"
    with pytest.raises(FileExistsError):
        write_marker(spark, path, "attempt-2")


def test_single_file_is_sorted_by_its_own_task(spark, scratch):
    df = spark.range(1000).selectExpr("id", "cast(id as string) line").repartition(7)
    write_lines(df, f"{scratch}/out", single_file=True, order_by=[F.col("id")])
    assert [r.line for r in read_lines(spark, f"{scratch}/out").collect()] == [str(i) for i in range(1000)]


def test_no_valid_cell_line_is_lost(spark):
    lines = ["M|1|2|3", "M|1\r|2|3", "M|007|2|3", "M|x|2|3"]
    df = lines_df(spark, lines, "M.txt")
    assert read_matrix(df).count() + cell_problems(df).count() == len(lines)
    assert cell_problems(df).count() == 2
    with pytest.raises(Exception, match="too large"):
        read_matrix(lines_df(spark, ["M|99999999999999999999|2|3"], "M.txt")).collect()


def test_only_one_trailing_carriage_return_goes(spark, scratch):
    write_lines(lines_df(spark, ["x\r\r", "y\r ", "z\r"]), f"{scratch}/out")
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/out").collect()) == ["x\r", "y\r ", "z"]


def test_operand_comes_from_the_base_name_without_a_search_through_the_path(spark):
    paths = ["M.txt", "a/M.txt", "a/b/N.txt", "N.txt/x", "a/m.txt", "aM.txt", "M.txt/", "", None]
    found = spark.createDataFrame([(p,) for p in paths], "file_name string").select(cells.file_operand().alias("operand"))
    assert [r.operand for r in found.collect()] == ["M", "M", "N", None, None, None, None, None, None]
    assert "regexp" not in found._jdf.queryExecution().optimizedPlan().toString()
