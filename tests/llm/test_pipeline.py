"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

from collections import Counter

import corpus_pipeline
from cabstand.llm.frames import stored
from cabstand.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split,
    text,
    with_clashing_columns,
    write_corpus,
)

FOOTER = "all rights reserved"
TEXTS_BY_CATEGORY = {
    "clean": [f"{text(n, 60)}\n{FOOTER}" for n in range(150)]
    + EDGE_CASE_TEXTS[:4]
    + EDGE_CASE_TEXTS[5:],
    "toxic": [f"{text(n, 60)} bah ugh" for n in range(200, 240)],
    "syndicated": [text(300, 80)] * 14,
    "near copies": [text(301, 90), text(301, 88), text(301, 90).upper()],
    "leak": [f"{text(302, 50)} {text(303, 20)}"],
}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    cases = [
        (category, content)
        for category, texts in TEXTS_BY_CATEGORY.items()
        for content in texts
    ]
    sources = [None, *"abcdefghijk"]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, t, None, sources[n % 12], len(t or ""))
            for n, (_, t) in enumerate(cases)
        ],
        labels=[
            (n, None, int(category == "toxic")) for n, (category, _) in enumerate(cases)
        ],
        benchmark=[(1, text(303, 20))],
    )
    docs = read_corpus_table(spark, corpus_dir, "documents")
    expected_dtypes = docs.dtypes
    expected_counts = Counter(category for category, _ in cases)
    docs, expected_counts["clean"] = (
        docs.union(docs.where("doc_id = 5")),
        expected_counts["clean"] + 1,
    )
    removals = [
        {"toxic": 40},
        {"syndicated": 13},
        {"near copies": 2, "clean": 1},
        {"leak": 1},
    ]

    for (_, stage), removed in zip(corpus_pipeline.STAGES[:-1], removals, strict=True):
        docs = stored(stage(spark, with_clashing_columns(docs), corpus_dir))
        output_rows, expected_counts = docs.collect(), expected_counts - Counter(
            removed
        )
        assert docs.dtypes == expected_dtypes
        assert Counter(cases[doc.doc_id][0] for doc in output_rows) == expected_counts
    assert [doc.doc_id for doc in output_rows if FOOTER in (doc.text or "")] == [0]
    assert all(doc.n_chars == len(doc.text or "") for doc in output_rows)

    chunks = corpus_pipeline.STAGES[-1][1](
        spark, with_clashing_columns(docs), corpus_dir
    ).collect()
    words_by_doc = {doc.doc_id: split(doc.text) for doc in output_rows}
    for chunk in chunks:
        assert (
            split(chunk.text)
            == words_by_doc[chunk.doc_id][chunk.first_word :][: chunk.n_words]
        )
    target_word_count = 1.5 * sum(map(len, words_by_doc.values()))
    assert (
        abs(sum(chunk.n_words for chunk in chunks) - target_word_count)
        <= len(sources) / 2
    )


def test_empty_corpus_returns_no_shards(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
