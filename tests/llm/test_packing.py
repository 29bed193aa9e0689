from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auditloom.llm import jobs
from auditloom.llm.packing import (
    HarmonicClasses,
    assemble_sequences,
    tokenize_and_chunk,
    get_default_tokenizer_path,
    pack_sequences,
)
from auditloom.llm.token_ids import BatchEncoder
from tests.llm.samples import make_edge_case_docs, generate_text, table
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aZé字😀1.—",
    "  ",
    "'s",
    "'",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = BatchEncoder(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_token_ids()


@pytest.mark.parametrize(
    "classes", [HarmonicClasses(), HarmonicClasses(100, 0), HarmonicClasses(7, 7)]
)
def test_chunks_fill_size_class_slots_within_slack(classes):
    slots = classes.slots()
    for num_tokens in range(1, 2 * classes.capacity + 2):
        chunks = list(classes.cut(num_tokens, slots))
        assert sum(length for _, length, _ in chunks) == num_tokens
        assert all(
            0 <= classes.capacity // count - length <= classes.slack
            for _, length, count in chunks
        )


def test_packing_round_trips_edge_case_docs(strained, ids_of):
    docs = (
        make_edge_case_docs()
        + [(100, "one of many copies")] * 300
        + [(200 + n, generate_text(n, 7 * n)) for n in range(80)]
    )
    packed_df = pack_sequences(
        tokenize_and_chunk(table(strained, docs)), pieces_per_worker=100
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {1024}

    actual = Counter()
    classes_by_sequence = defaultdict(list)
    for chunk in packed_df.collect():
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids.tolist(), chunk.start)
        )
        classes_by_sequence[chunk.sequence_id].append(chunk.per_sequence)
    encoded = [(doc_id, ids_of(text).tolist()) for doc_id, text in docs]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert all(
        len(set(classes)) == 1 and len(classes) <= classes[0]
        for classes in classes_by_sequence.values()
    )

    repacked_df = pack_sequences(
        tokenize_and_chunk(table(strained, docs[::-1]).coalesce(1)),
        pieces_per_worker=100,
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_empty_input_produces_no_sequences(spark):
    assert pack_sequences(tokenize_and_chunk(table(spark, []))).count() == 0


def test_job_packs_each_token_once_with_low_padding(
    spark, sample_dir, sample_rows, ids_of
):
    ids = {
        doc_id: ids_of(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    chunks = jobs.packed_sequences(spark, sample_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == doc_lengths[chunk.doc_id]
        doc_lengths[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : doc_lengths[chunk.doc_id]]
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(sequence_lengths.values()) <= 1024
    assert sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)
