from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import corpus_pipeline
from auditloom import llm
from auditloom.llm.main_text import extract_main_text
from auditloom.llm.packing import tokenize_and_chunk
from auditloom.llm.steps import store
from auditloom.llm.toxicity import train_toxicity
from auditloom.operators.frames import create_literal_table
from tests.llm.brute_force import tokenize
from tests.llm.samples import make_edge_case_docs, replace_random_words, table
from tests.llm.test_toxicity import (
    LABELS_SCHEMA,
    examples,
    generate_toxic_text,
    generate_clean_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark, out):
    labelled_docs, labels = examples()
    injected_docs = [
        (1000, generate_toxic_text(1000)),
        (1001, f"{generate_clean_text(1001)}\nA line at the foot."),
        (1002, f"{generate_clean_text(1002)}\nA line at the foot!"),
        (1003, generate_clean_text(1001)),
        (1004, replace_random_words(generate_clean_text(1002), 0, 1)),
    ]
    edge_case_docs = [
        (doc_id and 2000 + doc_id % 100, text) for doc_id, text in make_edge_case_docs()
    ]
    rows = [
        (*doc, None, [None, "a", "b"][n % 3], None)
        for n, doc in enumerate(labelled_docs + injected_docs + edge_case_docs)
    ]
    create_literal_table(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{out}/labels.parquet"
    )

    outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        result_df = store(apply_stage(spark, table(spark, rows, DOCUMENTS_SCHEMA), out))
        assert (
            name == "packing" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        )
        rows = outputs[name] = result_df.collect()
    ids_by_stage = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in outputs.items()
    }

    toxic_ids = {1000} | {doc_id for doc_id, is_toxic in labels if is_toxic}
    assert (
        ids_by_stage["toxicity"]
        == {doc_id for doc_id, _ in labelled_docs + injected_docs + edge_case_docs}
        - toxic_ids
    )
    assert 1003 not in ids_by_stage["line_dedup"]
    assert (1002, generate_clean_text(1002), len(generate_clean_text(1002))) in {
        (r.doc_id, r.text, r.n_chars) for r in outputs["line_dedup"]
    }
    assert ids_by_stage["line_dedup"] - ids_by_stage["near_dedup"] == {1004, 2005}
    tokens_before, tokens_after = (
        sum(len(tokenize(row.text)) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert abs(tokens_after - tokens_before) < 50
    assert (
        max(Counter((row.doc_id, row.text) for row in outputs["mixing"]).values()) == 3
    )
    first_chunk_counts = Counter(
        chunk.doc_id for chunk in outputs["packing"] if chunk.start == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in outputs["mixing"])


def test_text_decoding_operators_tolerate_invalid_utf8(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62E2') AS text, 1 AS toxic")
    assert extract_main_text(docs_df, "text").first().text == "a\ufffdb\ufffd"
    assert (
        train_toxicity(docs_df, docs_df).score(docs_df).select("score").first().score
        > 0
    )
    assert tokenize_and_chunk(docs_df).first().doc_tokens > 1


def test_empty_inputs_produce_no_sequences(spark, out):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        create_literal_table(spark, [], schema).write.parquet(f"{out}/{name}.parquet")
    assert corpus_pipeline.run(spark, out).count() == 0


def test_readme_examples_run(spark, sample_dir, out):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, {"spark": spark, "data_dir": sample_dir, "output_dir": out})
    assert spark.read.parquet(f"{out}/sequences").count() > 100
