"""Similar documents against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from grantwatch.llm.similar_sets import _meeting_pairs, set_summaries, signatures, similar_documents
from grantwatch.llm.words import distinct_per_text, hash_shingles, hash_words
from tests.llm.conftest import prose
from tests.llm.test_groups import edited, shingles


def groups_by_comparing_all(texts, size=4, percent=85):
    """(size of the set, smallest linked doc_id) of each text."""
    sets = {i: {hash(s) for s in shingles(text, size)} for i, text in texts.items()}
    lowest = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    before = None
    while before != lowest:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def test_similar_sets_share_a_signature():
    draw = random.Random(2)
    for percent in (50, 80, 85, 95):
        for _ in range(300):
            words = [f"w{k}" for k in range(draw.choice([3, 7, 12, 40, 300]))]
            least = -(-len(words) * percent // 100)
            other = words[:draw.randint(least, len(words))]
            while 100 * len(other) >= percent * (len(words) + sum(w[0] == "x" for w in other) + 1) and draw.random() < .9:
                other.append(f"x{len(other)}")
            sets = distinct_per_text(hash_shingles(hash_words(pa.array([" ".join(words), " ".join(other)])), 1))
            common = len(np.intersect1d(*np.split(sets.hashes, sets.bounds[1:2])))
            same = 100 * common >= percent * (len(sets.hashes) - common)
            owner, found = signatures(sets, percent)
            assert not same or set(words) == set(other) or set(found[owner == 0]) & set(found[owner == 1])


def test_groups_match_pairwise_comparison(table):
    texts = {100 * g + k: edited(prose(g, 80), 100 * g + k, k % 4) for g in range(8) for k in range(12)}
    texts |= {2000 + k: edited(prose(0, 400), k, k % 30) for k in range(60)}
    texts |= {900: prose(0, 80).upper(), 901: None, 902: " ", 903: "one two", 904: "ONE\ttwo", 905: "one"}
    got = similar_documents(table(texts.items())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_comparing_all(texts)


def test_only_links_of_a_template_are_found(table):
    template = prose(1, 200)
    texts = {}
    for k in range(300):  # texts on one template are less similar than each is to its one copy
        texts[k] = f"{template} {prose(1000 + k, 30)}"
        texts[10_000 + k] = texts[k] + f" end{k} end"
    got = similar_documents(table(texts.items())).collect()
    want = groups_by_comparing_all(texts)
    assert {i: lowest for i, (_, lowest) in want.items()} == {i: i % 10_000 for i in texts}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_odd_and_empty_tables(table, odd_rows):
    got = similar_documents(table(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {(r.doc_id, r.component_id) for r in got if r.n_shingles == 0} == {(0, 0), (1, 1), (2, 2), (None, None)}
    assert similar_documents(table([])).count() == 0


def test_large_texts_on_one_template_do_not_pair_up(table):
    template = prose(7, 1500)
    rows = [(k, f"{template} {prose(70 + k, 900)}") for k in range(5)] + [(9, f"{template} {prose(70, 900)} end")]
    classes = set_summaries(table(rows), 4).withColumnRenamed("n_shingles", "n")
    node_of = {r.node: r.doc_id for r in classes.collect()}
    meetings = classes.selectExpr("1L as signature", "node", "node as component")
    got = {frozenset((node_of[r.a], node_of[r.b])) for r in _meeting_pairs(meetings, classes, 85).collect()}
    assert got == {frozenset((0, 9))}
