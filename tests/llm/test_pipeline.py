"""Each stage of the corpus pipeline on made-up documents with nulls, repeated rows and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

EXTRA = ["copy", "row", "size", "copies", "chosen_doc_id", "text_sha256", "_digest", "bits", "COPY_2"]
DOCS = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{name} string" for name in EXTRA)
STAGES = dict(pipeline.STAGES)


def prose(seed: int, words: int) -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, *EXTRA) for row in rows], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(900, 20)), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


BASE = prose(1, 300)
ROWS = {
    "language": ([(1, prose(2, 30), "xx", "a"), (2, None, "xx", "a"), (3, "12 !", None, None), (None, prose(3, 9), None, "b"), (1, prose(2, 30), "xx", "a")],
                 [1, 1, None]),
    "exact duplicates": ([(1, "Same text", None, None), (2, "same TEXT", "xx", "a"), (2, "same TEXT", "xx", "a"), (3, None, None, "a"), (4, "", None, "a"),
                          (None, "other", None, None)], [2, 4, None]),
    "near duplicates": ([(5, BASE, None, None), (6, BASE.replace(" ", "\n"), "xx", "a"), (7, prose(8, 200), None, None), (8, None, None, "a"), (9, " ", None, "a"),
                         (7, prose(8, 200), None, None)], [5, 7, 7, 8]),
    "benchmark": ([(1, prose(4, 40), None, "a"), (2, f"{prose(5, 9)} {prose(900, 20).upper()} end", None, None), (3, None, None, None), (None, prose(6, 8), None, "b")],
                  [1, 3, None]),
}


@pytest.mark.parametrize("stage", ROWS)
def test_stage_keeps_the_right_documents_whole(spark, folder, stage):
    rows, kept = ROWS[stage]
    docs = frame(spark, rows)
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns
    assert Counter(r["doc_id"] for r in found.collect()) == Counter(kept)
    assert set(map(tuple, found.collect())) <= set(map(tuple, docs.collect()))


def test_mix_repeats_documents_as_the_targets_ask(spark, folder):
    rows = [(i, prose(i, 50), None, "ab"[i % 2]) for i in range(200)] + [(900, None, None, None), (901, "", None, "a")]
    docs = frame(spark, rows)
    found = STAGES["mix"](spark, docs, folder)
    assert found.columns == [*docs.columns, "copy_3"]
    words = Counter()
    for r in found.collect():
        assert tuple(r)[:-1] in {(*row, *EXTRA) for row in rows} and 1 <= r["copy_3"] <= 3
        words[r["source"]] += 50
    assert abs(words["a"] / 10_000 - 5 / 7) < 0.02 and abs(words["b"] / 10_000 - 2 / 7) < 0.02
    assert STAGES["mix"](spark, docs.drop(*EXTRA), folder).columns[-1] == "copy"


@pytest.mark.parametrize("stage", STAGES)
def test_stage_of_no_documents(spark, folder, stage):
    docs = frame(spark, [(1, "a", "xx", "a")]).where("false")
    assert STAGES[stage](spark, docs, folder).count() == 0
