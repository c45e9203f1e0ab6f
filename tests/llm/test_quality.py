"""Quality rules and classifier, mixture, decontamination and license scan on small tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantwatch.llm.decontamination import drop_contaminated, find_benchmark_items
from grantwatch.llm.license_scan import NOTICES, find_licenses
from grantwatch.llm.mixture import probabilities, reached_shares, sample_mixture
from grantwatch.llm.quality_classifier import AttentionModel, score_quality, train_quality_model
from grantwatch.llm.quality_rules import measure_quality
from tests.llm.conftest import prose


def test_repeated_windows_and_lines(table):
    text = "a b c d e f a b c d e x\nline one\nline one\n\n \nline"
    row = measure_quality(table([(1, text)])).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.n_lines) == (17, 10, 1, 4)
    assert row.base_failed and not row.kept


def test_rules_judge_each_row(table, odd_rows):
    good = "the story of a house and of the people in it is told by " + prose(1, 40)
    rows = [*odd_rows, (50, good), (51, "### $$$ " * 30 + good), (52, " ".join(f"x{w}" for w in prose(2, 200).split()))]
    got = measure_quality(table(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.kept, r.failed_rules) for r in got if r.doc_id and r.doc_id >= 50} == {
        50: (True, []), 51: (False, ["symbols"]), 52: (False, ["stop_words"])}
    assert measure_quality(table([])).count() == 0


def test_classifier_on_held_out_documents(spark, table, odd_rows):
    rows = [(i, prose(i, 80) if i % 3 else " | ".join(prose(i, 80).split())) for i in range(400)]
    docs = table(rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id bigint, quality int")
    model = train_quality_model(docs, labels)
    held_out = score_quality(docs, model).filter(F.crc32(F.col("doc_id").cast("string").cast("binary"))
                                                 % 5 == 0)
    right = [(r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out.collect()]
    assert len(right) > 40 and np.mean(right) > 0.95
    scores = [r.quality_score for r in score_quality(table(odd_rows), model).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    untrained = train_quality_model(docs, labels.limit(0))
    assert {r.quality_score for r in score_quality(table(odd_rows), untrained).collect()} == {0.5}


def test_a_score_depends_on_its_own_text_only():
    texts = [prose(k, 10 + 90 * k) + mark for k, mark in enumerate(["", "!", " 9", "é", "#"])] + ["", "x", prose(7, 30_000)]
    model = AttentionModel()
    alone = [model.predict(pa.array([text]))[0] for text in texts]
    assert len({round(float(score), 4) for score in alone}) > 4
    assert np.allclose(model.predict(pa.array(texts)), alone, atol=1e-5)
    assert np.allclose(model.predict(pa.array(texts[::-1])), alone[::-1], atol=1e-5)


def test_benchmark_items_are_found_where_they_stand(spark, table, odd_rows):
    items = [(k, prose(500 + k, 30)) for k in range(20)] + [(None, "x"), (98, None), (99, "too short")]
    changed = items[3][1].split()
    changed[-1] = "other"
    rows = [*odd_rows, (60, prose(1, 50) + " " + items[2][1].upper() + " " + prose(2, 9)),
            (61, " ".join(changed)), (62, items[4][1][:60]), (63, prose(3, 80))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in find_benchmark_items(table(rows), benchmark).collect()}
    assert got == {(60, 2, 50), (61, 3, 0)}
    assert drop_contaminated(table(rows), benchmark).count() == len(rows) - 2
    assert find_benchmark_items(table([]), benchmark).count() == 0


def test_licenses_are_found_in_odd_surroundings(spark, table, odd_rows):
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    rows = [*odd_rows, *[(100 + k, f"{prose(k, 20)}\n*** {text.upper()}! {prose(k, 3)}")
                         for k, (_, text) in enumerate(NOTICES)], (200, "licensed under the moon")]
    got = {(r.doc_id, r.license) for r in find_licenses(table(rows), notices).collect()}
    assert got == {(100 + k, name) for k, (name, _) in enumerate(NOTICES)}


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_raking_meets_all_marginals(share):
    totals = np.array([[50.0, 10, 5], [20, 10, 5]])
    chances = probabilities(totals, [np.array([0.5, 0.5]), np.array([0.4, 0.4, 0.2])], share)
    drawn = chances * totals
    assert 0 <= chances.min() and chances.max() <= 1
    assert drawn.sum(1) / drawn.sum() == pytest.approx([0.5, 0.5], abs=3e-4)
    assert drawn.sum(0) / drawn.sum() == pytest.approx([0.4, 0.4, 0.2], abs=3e-4)
    # The second column has 20 of 100 tokens, so its 40 % allow 50 in all.
    assert drawn.sum() == pytest.approx(min(100 * share, 50), rel=0.01)


def test_sampled_shares_match_the_targets(spark, table, odd_rows):
    docs = spark.range(20_000).selectExpr("id doc_id", "repeat('text ', 20) text",
                                          "if(id % 10 < 7, 'big', concat('s', id % 10)) source")
    drawn = sample_mixture(docs, {"source": {"big": 0.4}}, share=0.4)
    n, big = drawn.count(), drawn.filter("source = 'big'").count()
    assert n == pytest.approx(8000, rel=0.05) and big / n == pytest.approx(0.4, abs=0.02)
    shares = {r.value: (r.target, r.share) for r in reached_shares(drawn, {"source": {"big": 0.4}}).collect()}
    assert shares == {"big": (0.4, pytest.approx(big / n)), "(other)": (0.6, pytest.approx(1 - big / n))}
    odd = table(odd_rows).withColumn("source", F.lit(None).cast("string"))
    assert sample_mixture(odd, {"source": {"big": 0.4}}, share=1.0).count() == len(odd_rows)
    assert sample_mixture(odd.limit(0), {"source": {"big": 0.4}}).count() == 0
