"""Token files against the tokenizer's own output."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up for the test.
TEXTS = [
    "Hello, world! It's 2024 & we'll see.",
    None,
    "",
    " \t\n ",
    "É café ́x STRASSE İstanbul ΟΔΥΣΣΕΥΣ a b\u0085c",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "漢字かな \U0001f600‍\U0001f600 don't DON'T 'S",
    "word " * 5000,
]


def encoded(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_equals_whole_texts(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 5)
    encoder = tokens.WordTokenizer(TOKENIZER)
    for _ in range(2):
        counts, ids = encoder.encode(pa.array(TEXTS))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == [encoded(t) for t in TEXTS]


@pytest.mark.parametrize("top", [200, 300, 70_000, 2**32 - 1])
def test_any_position_is_read_directly(top):
    rand = np.random.default_rng(top)
    ids = (rand.random(5000) ** 4 * top).astype(np.uint32)
    ids[[0, 511, 512, 4999]] = top
    file = tokens.TokenFile(tokens.TokenFile.write(np.arange(2), np.array([2000, 3000]), ids))
    assert [file[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    for low, high in rand.integers(0, 5001, (200, 2)):
        assert file.ids(low, high).tolist() == ids[low:high].tolist()
    assert file.document(1).tolist() == ids[2000:].tolist()


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    docs = [(i * 7 % 101, TEXTS[i % len(TEXTS)], "x") for i in range(101)]
    df = spark.createDataFrame(docs, "doc_id int, text string, start string").repartition(5)
    files = tokens.write_tokens(df, f"{scratch}/out", TOKENIZER, 1)
    found = [tuple(r) for r in tokens.read_documents(f"{scratch}/out", files).orderBy("doc_id").collect()]
    want, start = [], 0
    for i, text, _ in sorted(docs):
        ids = np.array([*encoded(text), 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == want


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    files = tokens.write_tokens(df, f"{scratch}/out", TOKENIZER, 1)
    assert tokens.read_documents(f"{scratch}/out", files).count() == 0
