"""Each workload from text files to text files, checked byte for byte."""

import os

from pyspark.sql import functions as F

from tallyframe.operators import graph, matrix, text
from tallyframe.plans.graph import write_report
from tallyframe.plans.matrix import write_matrix_text
from tallyframe.sources.cells import read_matrix_files, read_tagged_cell_files
from tallyframe.sources.edges import read_edge_files
from tallyframe.sources.keyed import write_keyed
from tallyframe.sources.lines import read_line_table


def put(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(end.join(lines) + end)


def single_part(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8", newline="") as fh:
        return fh.read()


def test_word_count_files(spark, scratch):
    # Corpus text made up for the test, with CRLF line ends in one file.
    put(f"{scratch}/in", "a.txt", ["Ceci est un test.", "Un TEST, un seul!"])
    put(f"{scratch}/in", "b.txt", ["  ", "zèbre Zèbre"], end="\r\n")
    counts = text.word_count(read_line_table(spark, f"{scratch}/in"))
    write_keyed(counts, f"{scratch}/out", ["word"], "occurrences", single_file=True)
    assert single_part(f"{scratch}/out") == "ceci\t1\nest\t1\nseul\t1\ntest\t2\nun\t3\nzèbre\t2\n"


def test_follower_files(spark, scratch):
    put(f"{scratch}/in", "edges.txt", ["9 1", "9 2", "9 3", "10 1", "10\t1", "10 10", "2 9", "11 9", "5 1", " 5 2 "])
    edges = read_edge_files(spark, f"{scratch}/in")
    summary = graph.graph_summary(graph.follower_counts(edges))
    write_report(summary, f"{scratch}/report")
    assert single_part(f"{scratch}/report") == (
        "nb total de relations friend/follower : 10\n"
        "nb utilisateurs qui ont au moins un follower : 5\n"
        "nb max de followers par utilisateur : 3 ; par exemple utilisateur : 10\n"
        "nb min de followers par utilisateur : 1 ; par exemple utilisateur : 11\n"
    )


def test_matrix_files(spark, scratch):
    m = [[4, -1], [2, 6], [7, 3]]
    n = [[3, 9, 1, -2], [-1, 8, 5, 4]]
    put(f"{scratch}/in", "M.txt", [f"M|{i+1}|{j+1}|{v}" for i, r in enumerate(m) for j, v in enumerate(r)])
    put(f"{scratch}/in", "N.txt", [f"N|{i+1}|{j+1}|{v}" for i, r in enumerate(n) for j, v in enumerate(r)])
    cells = read_matrix_files(spark, f"{scratch}/in")
    product = matrix.multiply(matrix.operand(cells, "M"), matrix.operand(cells, "N"))
    write_matrix_text(product, f"{scratch}/out", numeric=True)
    text_out = single_part(f"{scratch}/out").splitlines()
    assert text_out[0] == "1,1\t13" and len(text_out) == 12
    assert text_out == [f"{i+1},{k+1}\t{sum(m[i][j] * n[j][k] for j in range(2))}" for i in range(3) for k in range(4)]
    tagged = read_tagged_cell_files(spark, f"{scratch}/in")
    by_tag = matrix.multiply(matrix.select_matrix(tagged, "M"), matrix.select_matrix(tagged, "N"))
    write_matrix_text(by_tag, f"{scratch}/out2", numeric=False, pad=True)
    assert single_part(f"{scratch}/out2").splitlines()[0] == "1,1\t 13"
    assert by_tag.where(F.col("value") == 0).count() == 1
