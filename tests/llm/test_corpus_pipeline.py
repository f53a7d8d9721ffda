import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import to_multiset
from tests.inspection import column, stopped_while_writing, read_target_table
from tests.llm.corpus import make_documents_df, prose, tokenizer_path, words

CONFLICTING_COLUMNS = [
    "id",
    "key",
    "kept",
    "number",
    "row",
    "rows",
    "spans",
    "score",
    "strength",
    "shard",
]


@pytest.fixture(autouse=True)
def no_arrow_limit_left_behind(spark):
    yield
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_SETTING)


@pytest.fixture
def write_source(spark, tmp_path):
    def write(rows, labels) -> str:
        docs_df = make_documents_df(spark, rows, clashing=CONFLICTING_COLUMNS)
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_pipeline_chains_stages_and_resumes_after_interrupted_write(
    spark, write_source, target
):
    rng = random.Random(19)
    clean_docs = {doc_id: prose(rng, rng.randint(10, 30)) for doc_id in range(60)}
    short_docs = {doc_id: prose(rng, 2) for doc_id in range(60, 70)}
    spam_docs = {
        doc_id: " ".join(f"{word}$$$" for word in words(rng, 100))
        for doc_id in range(100, 120)
    }
    # The email address is synthetic.
    pii_text = f"{prose(rng, 10)} kim@mail.example {prose(rng, 10)}"
    edge_case_rows = [
        (200, clean_docs[0]),
        (201, clean_docs[1] + " The end."),
        (2, clean_docs[2]),
        (300, pii_text),
        (400, None),
        (401, ""),
    ]
    rows = [
        *clean_docs.items(),
        *short_docs.items(),
        *spam_docs.items(),
        *edge_case_rows,
        (None, prose(rng, 20), None, None),
    ]
    labels = [(doc_id, 1) for doc_id in [*range(40), *short_docs]] + [
        (doc_id, 0) for doc_id in range(100, 110)
    ]
    source_dir = write_source(rows, labels)

    with stopped_while_writing("4_pii"):
        corpus_pipeline.run(spark, source_dir, target)
    chunks = (
        corpus_pipeline.run(spark, source_dir, target)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    stage_dirs = sorted(Path(target).iterdir())
    assert [len(list(stage_dir.iterdir())) for stage_dir in stage_dirs] == [
        1,
        1,
        1,
        2,
        1,
    ]
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None

    classified_df, rule_filtered_df, deduplicated_df, masked_df = (
        read_target_table(spark, target, stage_dir.name) for stage_dir in stage_dirs[:4]
    )
    assert set(column(classified_df, "doc_id")) - {400, 401} == {
        *clean_docs,
        *short_docs,
        200,
        201,
        300,
        None,
    }
    assert column(rule_filtered_df, "doc_id") == [
        *sorted([*clean_docs, 2]),
        200,
        201,
        300,
        None,
    ]
    assert (
        column(deduplicated_df, "doc_id")
        == column(masked_df, "doc_id")
        == [*clean_docs, 300, None]
    )
    assert (
        masked_df.dtypes == spark.read.parquet(f"{source_dir}/documents.parquet").dtypes
    )

    masked_rows = masked_df.orderBy("doc_id").collect()
    assert [row.text for row in masked_rows[1:]] == [
        *clean_docs.values(),
        pii_text.replace("kim@mail.example", "<EMAIL>"),
    ]
    assert all(
        row.n_chars == len(row.text) and row.spans == row.key == "extra"
        for row in masked_rows
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected_ids = [
        token_id
        for row in masked_rows
        for token_id in (*tokenizer.encode(row.text, add_special_tokens=False).ids, 2)
    ]
    assert (
        b"".join(chunk.token_ids for chunk in chunks)
        == np.array(expected_ids, "<u4").tobytes()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, write_source, name, stage
):
    rng = random.Random(23)
    text_a, text_b, text_c, long_text = (
        prose(rng, num_sentences) for num_sentences in (20, 20, 20, 4000)
    )
    blank_rows = [(5, None), (5, None), (6, ""), (None, " \n")]
    duplicate_rows = [(2, text_a), (3, long_text), (None, text_a), (None, text_c)]
    spam_rows = [
        (doc_id, " ".join(f"{word}$$$" for word in words(rng, 20)))
        for doc_id in range(10, 14)
    ]
    clean_docs = {doc_id: prose(rng, 20) for doc_id in range(20, 40)}
    rows = [
        (1, text_a),
        (2, text_b),
        (3, long_text),
        (None, text_c),
        *blank_rows,
        *duplicate_rows,
        *spam_rows,
        *clean_docs.items(),
    ]
    labels = [
        *((doc_id, 1) for doc_id in (3, 5, 6, *clean_docs)),
        *((doc_id, 0) for doc_id, _ in spam_rows),
    ]
    source_dir = write_source([(*row, None, None) for row in rows], labels)
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    result_df = stage(spark, docs_df, source_dir)

    if name == "packing":
        tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
        token_counts = [
            (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
            for doc_id, text in rows
        ]
        chunks = result_df.collect()
        assert to_multiset(
            (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if chunk.start == 0
        ) == to_multiset(token_counts)
        assert sum(chunk.length for chunk in chunks) == sum(
            count for _, count in token_counts
        )
    else:
        dropped_by_stage = {
            "quality_classifier": spam_rows,
            "quality_rules": blank_rows + spam_rows,
            "near_duplicates": duplicate_rows,
            "pii": [],
        }
        assert result_df.dtypes == docs_df.dtypes and to_multiset(
            result_df.select("doc_id", "text")
        ) == to_multiset(rows) - to_multiset(dropped_by_stage[name])


def test_empty_corpus_returns_no_rows(spark, write_source):
    assert corpus_pipeline.run(spark, write_source([], [])).collect() == []
