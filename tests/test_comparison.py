from tallyframe.plans.comparison import compare_saved_results, differences


def test_differences(spark):
    saved = [("same", 2.0), ("split", 1.0), ("split", 2.0), ("gone", 0.0), ("off", 5.0), ("near", 1e6)]
    fresh = [("same", 2.0), ("split", 3.0), ("added", 0.0), ("off", 5.1), ("near", 1e6 + 1e-5)]
    tables = [spark.createDataFrame(rows, "key string, value double") for rows in (saved, fresh)]
    found = sorted(map(tuple, differences(*tables, tolerance=1e-9).collect()))
    assert found == [("added", None, 0.0, "new"), ("gone", 0.0, None, "missing"), ("off", 5.0, 5.1, "changed")]
    assert differences(tables[0], tables[0]).count() == 0
    assert {r.key for r in differences(*tables).collect()} == {"added", "gone", "off", "near"}


def test_saved_outputs_of_the_same_input_have_no_differences(spark, scratch):
    # Inputs and saved lines made up for the test.
    lines = {
        "text_lines": [("a.txt", "One two two")],
        "edge_lines": [("e.txt", "9 1"), ("e.txt", "9 2")],
        "cell_lines": [("M.txt", "M|1|01|2"), ("N.txt", "N|01|3|0.5"), ("N.txt", "N|01|4|0")],
    }
    for name, rows in lines.items():
        rows = [(i, *row[:1], i, row[1]) for i, row in enumerate(rows)]
        table = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
        table.write.parquet(f"{scratch}/{name}.parquet")
    saved = [("word_count", "one\t1"), ("word_count", "two\t2"), ("follower_counts", "9\t2 ")]
    saved += [("partial_products", "1,3\t1.0"), ("partial_products", "1,4\t0.0"), ("partial_products", "junk")]
    schema = "line_id bigint, job string, line string"
    numbered = [(i, *row) for i, row in enumerate(saved)]
    spark.createDataFrame(numbered, schema).write.parquet(f"{scratch}/saved_outputs.parquet")
    assert compare_saved_results(spark, scratch).count() == 0
