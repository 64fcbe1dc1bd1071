"""The whole corpus pipeline over small tables. Texts and secrets are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate int"


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        items = [("b1", "one two three four five six seven eight nine ten eleven"), (None, None)]
        spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)
    return write


def prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(2, 8))) for _ in range(80))


def test_all_stages_and_a_stop(spark, tables, tmp_path, monkeypatch):
    rows = [(i, prose(i), "en", "ab"[i % 2], 0, i) for i in range(40)]
    rows += [rows[3], (50, prose(3), "en", "a", 0, 1), (51, None, None, None, None, None), (52, "", None, "a", 0, 1),
             (53, prose(53) + " one two three four five six seven eight nine ten " + prose(54), None, None, None, 1),
             (54, prose(55) + " password=abcdef123456xyz", "en", "b", 0, 1)]
    folder, stages, called = tables(rows), corpus_pipeline.STAGES, []

    def counted(number, stage, stops):
        def run(*args):
            called.append(number)
            if stops:
                raise RuntimeError("stopped")
            return stage(*args)
        return run

    for stop in (2, None):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, counted(i, stage, i == stop)) for i, (name, stage) in enumerate(stages)])
        if stop:
            with pytest.raises(RuntimeError, match="stopped"):
                corpus_pipeline.run(spark, folder, str(tmp_path / "run"))
    found = corpus_pipeline.run(spark, folder, str(tmp_path / "run")).collect()
    assert called == [0, 1, 2, 2, 3, 4]
    texts = {r.doc_id: r.text for r in found}
    assert set(texts) <= set(range(40)) | {53, 54} and len(texts) > 20
    assert all(texts[i] == prose(i) for i in texts if i < 40)
    assert "seven eight" not in texts.get(53, "") and "abcdef123456" not in texts.get(54, "")
    assert {r.rate for r in found if r.doc_id < 40} == {i for i in texts if i < 40}


def test_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
