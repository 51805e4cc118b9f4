"""The whole way from raw documents to token ids, on a small folder of tables made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shopledger.llm import byte_bpe
from tests.llm.test_corpus import SCHEMA, words

SHARED = "this line of more than forty characters stands in many documents"
ITEM = words(70, 30)
LONG = words(60, 300)


def texts() -> dict[int | None, str | None]:
    rng = np.random.default_rng(8)
    found = {i: f"{words(100 + i, 60)}\n{SHARED}\n{words(200 + i, 20)}" for i in range(6)}
    found |= {10: LONG, 11: LONG, 12: LONG.replace("\n", " ") + " more"}  # copies and a near copy
    found |= {20: f"{words(71, 50)} {ITEM} {words(72, 50)}"}  # a benchmark passage
    found |= {30: None, 31: "", 32: "too short", 33: "again and again we say " * 20}
    found |= {40: " ".join(rng.permutation(words(73, 20_000).split())), None: words(74, 90)}
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, "s", len(t or ""), "own score", "own lines") for i, t in texts().items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(6)] + [(None, None)], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, given = [set(texts())], {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
        rows = docs.collect()
        ids.append({r.doc_id for r in rows})
        assert len(rows) == len(ids[-1])
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [{30, 31, 32, 33}, set(), {11, 12}, {20}]
    for row in rows:
        assert (row.score, row.n_lines, row.n_chars) == ("own score", "own lines", len(row.text))
        assert (SHARED in row.text) == (row.doc_id == 5)
        if row.doc_id not in range(5):
            assert row == given[row.doc_id]


def test_rows_without_an_own_id_are_judged_by_their_text(spark, folder):
    copy, passage = words(75, 90), f"{words(76, 50)} {ITEM}"
    rows = [(None, copy), (None, copy), (3, copy), (3, copy), (None, passage), (4, words(77, 90)), (4, passage), (None, words(78, 90))]
    docs = spark.createDataFrame([(i, t, None, "s", len(t), "", "") for i, t in rows], SCHEMA)
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert sorted(r.text for r in once.collect()) == sorted({t for _, t in rows})
    assert [r.doc_id for r in once.where(F.col("text") == copy).collect()] == [3]
    clean = corpus_pipeline.remove_benchmark_passages(spark, docs, folder)
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in rows if t != passage)


def test_token_ids_of_all_kept_documents(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.ByteBPE(file.read()).rank
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {0, 1, 2, 3, 4, 5, 10, 40, None}
    assert all(len(r.ids) == r.n_tokens for r in rows.values())
    assert all(rows[i].ids == library.encode_ordinary(texts()[i]) for i in (5, 10, 40, None))


def test_empty_tables_pass_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
