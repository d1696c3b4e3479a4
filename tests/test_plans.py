"""Plan checks: built-in expressions only, no Cartesian products, and scans
that read only the columns a job needs."""

import pytest
from compare import data_dir

from tallyframe.plans import corpus, feed, graph, matrix


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [corpus.tokenize, corpus.corpus_summary, corpus.word_file_counts, graph.user_degrees,
     graph.mutual_follows, graph.follower_walk_counts, feed.feed_daily_new_followers,
     matrix.partial_products, matrix.gram_matrix, matrix.matrix_stats, matrix.cell_file_audit],
)
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scans_are_pruned(spark):
    plan = plan_of(graph.read_edges(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    plan = plan_of(matrix.select_matrix(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    plan = plan_of(corpus.word_count_per_file(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan


def test_core_operators_stay_in_the_jvm(spark):
    from tallyframe.operators import graph as g
    from tallyframe.operators import matrix as m
    from tallyframe.operators import text as t
    from tallyframe.sources.cells import read_matrix
    from tallyframe.sources.edges import read_edges
    from tallyframe.sources.lines import load_table

    folder = data_dir("sf0.01")
    cells = read_matrix(load_table(spark, folder, "cell_lines"))
    frames = [
        t.word_count(load_table(spark, folder, "text_lines")),
        g.graph_summary(g.follower_counts(read_edges(load_table(spark, folder, "edge_lines")))),
        m.multiply(m.operand(cells, "M"), m.operand(cells, "N")),
    ]
    for df in frames:
        plan = plan_of(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan
    assert "partial_count" in plan_of(frames[0])
