"""Near-duplicates, repeated lines and repeated strings against brute force."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from grantwatch.llm import storage
from grantwatch.llm.components import connected_components
from grantwatch.llm.near_duplicates import (BAND_SIZE, BANDS, FILTER_BITS, _band_members, _buckets, _filter_places,
                                            linking_places, near_duplicate_components, repeated_places)
from grantwatch.llm.repeated_lines import document_repeated_lines, remove_repeated_units
from grantwatch.llm.repeated_strings import _merged, remove_repeated_strings
from grantwatch.llm.suffix_groups import sort_suffixes
from tests.llm.conftest import prose


def edited(text, seed, edits):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def shingles(text, size):
    words = (text or "").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*[words[k:] for k in range(size)]))


def test_near_duplicates_match_pairwise_comparison(table):
    rows = [(100 * g + k, edited(prose(g, 60), 100 * g + k, k % 5)) for g in range(6)
            for k in range(8)]
    rows += [(900, prose(0, 60).upper()), (901, None), (902, ""), (903, "one"), (904, "ONE")]
    sets = {i: shingles(t, 2) for i, t in rows}
    lowest = {i: i for i in sets}
    for _ in rows:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = near_duplicate_components(table(rows), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} \
        == {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in sets}


def test_every_near_copy_on_a_template_is_linked(table):
    template = prose(1, 160)
    rows = []
    for k in range(400):  # texts on one template are 0.71 similar, each with one copy at 0.81
        words = f"{template} {prose(1000 + k, 32)}".split()
        copy = [*words[:-1], "end"]
        for at in range(5, 5 + 9 * 10, 10):
            copy[at] = f"new{k}x{at}"
        rows += [(k, " ".join(words)), (10_000 + k, " ".join(copy))]
    sets = {i: {hash(pair) for pair in shingles(t, 2)} for i, t in rows}
    similar = {(a, b) for a, b in combinations(sets, 2) if 180 * len(sets[a] & sets[b])
               >= 80 * (len(sets[a]) + len(sets[b]))}
    assert similar == {(k, 10_000 + k) for k in range(400)}
    got = near_duplicate_components(table(rows), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 10_000 for i in sets}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 2)]
    got = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(31)},
                                                  **{i: 100 for i in range(100, 140)}}


def test_suffixes_are_sorted():
    draw = random.Random(4)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 6])) for _ in range(draw.randint(0, 40))] + [0]
        assert sort_suffixes(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeats(rows, length):
    """Expected remaining bytes, spans and all; rows must come in order."""
    seen, result = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        result[doc_id] = bytes(c for at, c in enumerate(data) if at not in gone)
    return result


def test_repeated_strings_match_brute_force(table):
    passage = prose(50, 40)
    rows = [(i, prose(i, 30) + passage[i:i + 150] + prose(90 + i, 20)) for i in range(12)]
    rows += [(20, "ab" * 200), (21, rows[3][1]), (22, None), (23, "é" * 130), (24, "x" * 99)]
    got = remove_repeated_strings(table(rows)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == without_repeats(rows, 100)
    for row in got:
        assert row.n_bytes - len(row.kept) == sum(span["size"] for span in row.spans)


def test_overlapping_spans_are_merged_before_they_are_sent(spark):
    rows = [(1, 7, [(0, 100), (50, 120), (170, 5), (400, 100)]), (2, 7, [(3, 100)])]
    kind = "doc_id bigint, version bigint, spans array<struct<start:int,size:int>>"
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in _merged(spark.createDataFrame(rows, kind)).collect()}
    assert got == {1: [(0, 175), (400, 100)], 2: [(3, 100)]}


def test_long_lists_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(storage, "SMALL_SIDE_ROWS", 10)
    lists = spark.createDataFrame([(k, list(range(4))) for k in range(3)], "id int, found array<int>")
    assert "broadcast" in storage.small_side(lists)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in storage.small_side(lists, "found")._jdf.queryExecution().logical().toString()


def test_repeated_lines_keep_the_first_and_the_offsets(table):
    line = "this line of seven words comes back\n"
    rows = [(1, "intro\n" + line), (2, line.upper() + "short line\n" + line), (3, "short line\n"), (4, None)]
    got = {r.doc_id: (r.text, [tuple(s) for s in r.removed])
           for r in remove_repeated_units(table(rows)).collect()}
    assert got == {1: (rows[0][1], []), 2: ("short line\n", [(0, 36), (47, 36)]),
                   3: ("short line\n", []), 4: (None, [])}


def test_short_repeated_lines_are_removed_if_asked(table):
    rows = [(1, "one\n\ntwo words\n"), (2, "Two  words\n\nnew\none"), (3, "one\n")]
    got = {r.doc_id: r.text for r in remove_repeated_units(table(rows), least_words=1).collect()}
    assert got == {1: rows[0][1], 2: "\nnew\n", 3: ""}


def test_copied_sentences_are_removed_from_documents_but_stock_phrases_stay(spark, table, tmp_path):
    draw = random.Random(6)
    passages = [[prose(10 * k + n, draw.randint(3, 12)) + "." for n in range(5)] for k in range(4)]
    rows = []
    for doc_id in range(40):
        parts = [prose(900 + doc_id, 9) + ".", "Thank you!", "\n"]
        passage = draw.choice(passages)
        first = draw.randint(0, 4)
        parts += passage[first:first + draw.randint(1, 5)] + [prose(500 + doc_id, 6) + "."]
        rows.append((doc_id, " ".join(parts)))
    table(rows).write.parquet(str(tmp_path / "documents.parquet"))
    seen, want = set(), {}
    for doc_id, text in rows:  # sentences with the blank after them, as runs of repeated ones
        units = re.findall(r".*?(?:[.!?][ \t]|\n|$)", text, re.S)
        repeated = [" ".join(unit.lower().split()) in seen for unit in units]
        seen.update(" ".join(unit.lower().split()) for unit in units)
        kept = []
        for again, run in groupby([u for u in zip(units, repeated)], key=lambda u: u[1] or not u[0].split()):
            run = [unit for unit, _ in run]
            long = again and sum(len(unit.split()) for unit in run) >= 20
            kept += [unit for unit in run if not long or not unit.split()]
        want[doc_id] = "".join(kept)
    got = {r.doc_id: r.text for r in document_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == want
    assert any(want[doc_id] != text for doc_id, text in rows)
    assert sum("Thank you!" in text for text in want.values()) > 5  # beside short runs only


@pytest.mark.parametrize("operator", [near_duplicate_components, remove_repeated_units,
                                      remove_repeated_strings])
def test_odd_and_empty_tables(table, odd_rows, operator):
    assert operator(table(odd_rows)).count() == len(odd_rows)
    assert operator(table([])).count() == 0


def test_filter_keeps_every_shingle_of_several_sets(spark):
    draw = np.random.default_rng(3)
    lists = [np.unique(draw.integers(-400, 400, 40)).tolist() for _ in range(30)] + [[]]
    rows = spark.createDataFrame([(x,) for x in lists], "prefix array<bigint>").repartition(4)
    held = Counter(shingle for found in lists for shingle in found)
    bitmap = np.unpackbits(repeated_places(rows))
    several = np.array([shingle for shingle, n in held.items() if n > 1])
    assert bitmap.sum() == len(several)
    assert bitmap[_filter_places(several)].all()


def test_only_shingles_of_several_components_are_joined(spark):
    draw = np.random.default_rng(4)
    rows = [(k % 6, np.unique(draw.integers(-150, 150, 12)).tolist()) for k in range(30)] + [(7, [])]
    owners = {}
    for component, found in rows:
        for shingle in found:
            owners.setdefault(shingle, []).append(component)
    bitmap = np.unpackbits(linking_places(spark.createDataFrame(rows, "component bigint, prefix array<bigint>")),
                           bitorder="little")
    want = {shingle % (1 << FILTER_BITS) for shingle, found in owners.items() if len(set(found)) > 1}
    assert set(np.flatnonzero(bitmap).tolist()) == want
    assert any(len(found) > len(set(found)) == 1 for found in owners.values())  # repeated in one component


def test_buckets_hold_all_classes_that_agree_in_a_band(spark):
    draw = np.random.default_rng(5)
    rows = draw.integers(0, 3, (40, BANDS, BAND_SIZE), dtype=np.uint8)
    classes = spark.createDataFrame([(bytes([k]), k, bytearray(row.tobytes())) for k, row in enumerate(rows)],
                                    "set_id binary, first_doc int, registers binary")
    want = set()
    for band in range(BANDS):
        for value in {row[band].tobytes() for row in rows}:
            members = frozenset(k for k, row in enumerate(rows) if row[band].tobytes() == value)
            want |= {(band, members)} if len(members) > 1 else set()
    assert _band_members(classes).count() == sum(len(members) for _, members in want)  # no single ones
    found = {}
    for r in _buckets(classes).collect():
        k, following = r.set_id[0], (rows[r.set_id[0]].tobytes() * 2)[(r.bucket // 256**BAND_SIZE + 1) * BAND_SIZE:][:20]
        assert bytes(r.following) == following
        found.setdefault((r.bucket, r.oldest[0]), set()).add(k)
    assert {(bucket // 256**BAND_SIZE, frozenset(members)) for (bucket, _), members in found.items()} == want
    assert all(min(members) == oldest for (_, oldest), members in found.items())
