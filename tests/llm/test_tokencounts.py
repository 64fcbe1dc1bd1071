"""Token counts in flat files against splitting the whole stream."""

import random

import numpy as np

from rebuy.llm.tokencounts import count_tokens, read_token_files


def lengths(tokens, separator=9):
    found, start = [], 0
    for i, t in enumerate(tokens):
        if t == separator:
            found.append((start, i - start, True))
            start = i + 1
    return found + ([(start, len(tokens) - start, False)] if start < len(tokens) else [])


def test_documents_across_blocks(spark, tmp_path):
    rng = random.Random(8)
    streams = {f"f{i}.bin": [rng.choice([1, 2, 3, 9][: 3 + (i % 3 > 0)]) for _ in range(rng.randrange(1, 90))] for i in range(8)}
    streams["ends.bin"], streams["only.bin"] = [1, 2, 9], [9, 9, 9]
    for name, tokens in streams.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    found = count_tokens(read_token_files(spark, str(tmp_path), block_bytes=8), 9).collect()
    for name, tokens in streams.items():
        own = sorted((r.start, r.n_tokens, r.closed) for r in found if r.file.endswith(f"/{name}"))
        assert own == lengths(tokens), name


def test_odd_blocks(spark):
    data = lambda *t: bytearray(np.array(t, "<u4").tobytes())
    rows = [(None, 0, data(1, 9, 1)), (None, 1, None), (None, 2, data(1, 9)), (None, 2, data(1, 9)), ("empty", 0, data())]
    blocks = spark.createDataFrame(rows, "file string, block long, content binary")
    found = sorted((r.start, r.n_tokens, r.closed) for r in count_tokens(blocks, 9, "<u4").collect())
    assert found == [(0, 1, True), (2, 2, True)]
    assert count_tokens(blocks.limit(0), 9).count() == 0


def test_files_are_never_loaded_whole(spark, tmp_path):
    (tmp_path / "a b.bin").write_bytes(np.array([1, 2, 9] * 20, "<u2").tobytes())
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "16")
    try:
        found = count_tokens(read_token_files(spark, str(tmp_path), block_bytes=8), 9).collect()
    finally:
        spark.conf.unset(limit)
    assert sorted((r.start, r.n_tokens) for r in found) == [(3 * i, 2) for i in range(20)]
