from tallyframe.__main__ import jobs, main


def test_cli_lists_every_job():
    known = jobs()
    for name in ("word_count", "follower_summary", "matmul", "feed_merge_edges", "matrix_row_sums"):
        assert name in known
    assert "summary_of_saved" not in known and "staged_product" not in known


def test_cli_runs_a_job(spark, capsys):
    from compare import data_dir

    assert main(["corpus_summary", data_dir("sf0.01"), "--show", "1"]) == 0
    assert "distinct_words" in capsys.readouterr().out
