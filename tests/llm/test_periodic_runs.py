"""Runs of words against a search that tries every period."""

import random

import pyarrow as pa
import pytest

from grantwatch.llm.periodic_runs import collapse_runs, find_runs
from grantwatch.llm.words import hash_words
from tests.llm.conftest import prose


def runs_by_trying(words, min_words=24, min_repeats=3):
    """(start, length, period) of every run; a stretch belongs to its smallest period."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(min_words, min_repeats * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_trying_every_period():
    draw = random.Random(9)
    texts = []
    for _ in range(1500):
        parts = []
        for _ in range(draw.randint(0, 4)):
            root = [draw.choice("ab" if draw.random() < .5 else "abcdefgh") for _ in range(draw.randint(1, 14))]
            parts += (root * draw.randint(1, 12))[:draw.randint(1, 90)]
        texts.append(" ".join(parts))
    for limits in ((24, 3), (6, 3), (10, 2), (7, 5)):
        found = find_runs(hash_words(pa.array(texts), keep_case=True), *limits)
        want = [(at, *run) for at, text in enumerate(texts) for run in runs_by_trying(text.split(), *limits)]
        assert [tuple(row) for row in found.tolist()] == want


def test_runs_are_cut_to_their_first_period(table):
    line = prose(3, 9)
    rows = [(1, f"intro\n{line}\n{line}\n{line} {line} end"), (2, f"{line} {line}"), (3, "No no " * 12),
            (4, f"{line} {line} {line}".upper() + f" {line} {line}")]
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed)
           for row in collapse_runs(table(rows)).collect()}
    assert got == {1: ([(1, 36, 9)], f"intro {line} end"), 2: ([], f"{line} {line}"),
                   3: ([(0, 24, 2)], "No no"), 4: ([(0, 27, 9)], f"{line.upper()} {line} {line}")}


@pytest.mark.parametrize("limits", [(1, 3), (24, 1)])
def test_limits_that_name_no_run_are_refused(table, limits):
    with pytest.raises(ValueError):
        collapse_runs(table([]), *limits)


def test_odd_and_empty_tables(table, odd_rows):
    got = collapse_runs(table(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {row.collapsed for row in got if row.doc_id in (0, 1, 2)} == {""}
    assert [tuple(run) for row in got for run in row.runs] == [(0, 900, 1)]
    assert collapse_runs(table([])).count() == 0
