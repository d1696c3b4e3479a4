"""Jobs from text folders to an output folder that keeps the newest finished run."""

import os

import pytest

from tallyframe.plans import nightly

# Inputs made up for the test.
FILES = {
    "corpus/deep/er/a.txt": "Pear fig\nfig\n",
    "edges/e.txt": "7 1\n\n7 2\n30 7\n",
    "cells/M.txt": "M|1|1|2\nM|10|1|1\nM|2|1|0.5\n",
    "cells/N.txt": "N|1|4|3\nnot a cell\n",
}


def put(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)


def lines_of(result, job):
    rows = result.where(f"job = '{job}'").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


def test_a_new_run_replaces_the_results(spark, scratch):
    put(scratch, FILES)
    folders = [f"{scratch}/{name}" for name in ("corpus", "edges", "cells")]
    out = f"{scratch}/out"
    with pytest.raises(FileNotFoundError):
        nightly.current_results(spark, out)
    first = nightly.run_all(spark, *folders, out)
    assert lines_of(first, "word_count") == ["fig\t2", "pear\t1"]
    assert lines_of(first, "matmul") == ["1,4\t6", "2,4\t1.5", "10,4\t3"]
    assert lines_of(first, "follower_report")[2].endswith(": 2 ; par exemple utilisateur : 7")

    put(scratch, {"corpus/b.txt": "apple\n"})
    nightly.run_all(spark, *folders, out)
    assert lines_of(nightly.current_results(spark, out), "word_count") == ["apple\t1", "fig\t2", "pear\t1"]

    # A record that was never filled does not count as a run, and the next run goes on after it.
    put(out, {"runs/3": ""})
    assert len(lines_of(nightly.current_results(spark, out), "word_count")) == 3
    put(scratch, {"corpus/b.txt": "\n"})
    assert lines_of(nightly.run_all(spark, *folders, out), "word_count") == ["fig\t2", "pear\t1"]
