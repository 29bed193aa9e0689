from __future__ import annotations

import random

import pytest

from auditloom.llm import jobs
from auditloom.llm.lines import dedup_lines
from tests.llm import brute_force
from tests.llm.samples import generate_text, table
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_randomly_edited_lines_match_brute_force(strained, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "",
        "a",
        "abab",
        "aaaaaaaaaaaa",
        *(generate_text(seed, seed) for seed in range(1, 12)),
    ]
    docs = [
        (n, "\n".join(apply_random_edits(rng.choice(originals), rng) for _ in range(6)))
        for n in range(60)
    ]
    actual = (
        dedup_lines(table(strained, docs), max_edits).select(*RESULT_COLUMNS).collect()
    )
    assert_same_rows(actual, brute_force.deduplicate_lines(docs, max_edits))


def test_handles_edge_cases(spark):
    long_line = generate_text(0, 30_000)
    many_lines = "\n".join(generate_text(seed, 4) for seed in range(1, 20_001))
    cases = [
        ((1, None), (1, None, 0, 0)),
        ((2, ""), (2, "", 0, 0)),
        (
            (3, "first line\n\n \nfirst lime\nlast one\n"),
            (3, "first line\n\n \nlast one\n", 3, 1),
        ),
        # Near duplicate of a line that was itself removed.
        ((4, "first limes"), (4, "", 1, 1)),
        ((5, "delivered twice"), (5, "delivered twice", 1, 0)),
        ((5, "delivered twice"), (5, "delivered twice", 1, 0)),
        ((None, "last one\nwithout an id"), (None, "without an id", 2, 1)),
        ((6, long_line), (6, long_line, 1, 0)),
        ((7, long_line[:99_999] + "!" + long_line[99_999:]), (7, "", 1, 1)),
        ((8, many_lines), (8, many_lines, 20_000, 0)),
    ]
    docs_df = table(spark, [input_row for input_row, _ in cases])
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select(*RESULT_COLUMNS).collect(),
        [expected for _, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    expected = brute_force.deduplicate_lines(
        sample_rows("documents", "doc_id", "text"), 1
    )
    assert_same_rows(jobs.deduplicated_lines(spark, sample_dir).collect(), expected)
