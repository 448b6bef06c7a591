"""Analyst signals and answers, checked against the marts they quote."""

import pytest

from marginflow import jobs
from marginflow.plans.insights import DEFAULT_TOPIC, QUESTION_TOPICS, analyst_answers, answer_analyst_questions
from marginflow.sources.tables import Tables


@pytest.fixture(scope="module")
def marts(spark, sf_mid):
    t = Tables(spark, sf_mid)
    return (
        {r["product_id"]: r for r in jobs.r2_of(t).collect()},
        {r["customer_type"]: r for r in jobs.r3_of(t).collect()},
        {r["rank"]: r for r in jobs.r5_of(t).collect()},
        {(r["signal"], r["subject"]): r["value"] for r in jobs.signals_of(t).collect()},
    )


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(float(b)))


def test_signals_quote_the_marts(marts):
    scorecard, segments, ranking, signals = marts
    hero = scorecard["P0001"]
    assert _same(signals[("hero_margin", "P0001")], hero["contribution_margin"])
    assert _same(signals[("hero_revenue_growth", "P0001")], hero["yoy_revenue_growth"])
    assert _same(signals[("hero_margin_change", "P0001")], hero["margin_change"])
    assert _same(signals[("risk_refund_rate", "P0005")], scorecard["P0005"]["refund_rate"])
    for kind, row in segments.items():
        assert _same(signals[("segment_ltv_90d", kind)], row["ltv_90d"])
        assert _same(signals[("segment_repeat_rate", kind)], row["repeat_rate"])
    best = min(scorecard.values(), key=lambda r: (-r["contribution_profit"], r["product_id"]))
    assert _same(signals[("best_product_profit", best["product_id"])], best["contribution_profit"])
    top = ranking[1]
    assert _same(signals[("best_campaign_ltp_to_cac", top["campaign_id"])], top["ltp_to_cac"])
    expected_rows = 3 + 1 + 3 * len(segments) + 1 + 1
    assert len(signals) == expected_rows


def test_every_topic_has_one_answer_with_figures(spark, sf_mid):
    answers = {r["topic"]: r["answer"] for r in analyst_answers(jobs.signals_of(Tables(spark, sf_mid))).collect()}
    assert set(answers) == {t for t, _ in QUESTION_TOPICS} | {DEFAULT_TOPIC}
    assert all(a and any(ch.isdigit() for ch in a) for a in answers.values())


def test_questions_keep_every_row(spark, sf_mid):
    questions = spark.read.parquet(f"{sf_mid}/conversations.parquet")
    got = answer_analyst_questions(questions, jobs.signals_of(Tables(spark, sf_mid)))
    assert got.count() == questions.count()
    assert got.where("answer IS NULL").count() == 0
