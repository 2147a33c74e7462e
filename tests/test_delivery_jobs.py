"""Jobs that hand tables on: cleaned exports, files, call lists and current answers."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from conftest import duck
from tabfit.plans import campaign, requests, sparse
from tabfit.sources.csv import read_csv, write_csv


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def _document(row):
    """A document as plain Python reads it, or None when it cannot be read."""
    number, kind, date, amount, currency, party, status, lines, note = ((v or "").strip(" ") or None for v in row)
    try:
        if date and re.fullmatch(r"\d{2}\.\d{2}\.\d{4}", date, re.A):
            date = dt.datetime.strptime(date, "%d.%m.%Y").date()
        elif date:
            date = dt.date.fromisoformat(date if re.fullmatch(r"\d{4}-\d{2}-\d{2}", date, re.A) else "bad")
    except ValueError:
        return None
    if amount:
        whole = amount.lstrip("-").split(".")[0].replace(",", "")
        if not re.fullmatch(r"-?(\d+|\d{1,3}(,\d{3})+)(\.\d\d?)?", amount, re.A) or len(whole) > 16:
            return None
        amount = Decimal(amount.replace(",", ""))
    if lines and not (re.fullmatch(r"\d+", lines, re.A) and int(lines) < 2**31):
        return None
    return number, kind, date, amount, currency, party, status and status.upper(), lines and int(lines), note


def test_note_words_match_plain_python(spark, data_dir):
    notes = duck(data_dir).execute(
        "SELECT DISTINCT contact_id, agent_note, y FROM campaign_contacts WHERE agent_note IS NOT NULL AND y IS NOT NULL"
    ).fetchall()
    words, subscribed = {}, sum(y == 1 for *_, y in notes)
    for _, note, y in notes:
        for word in set(note.lower().split()):
            words.setdefault(word, []).append(y == 1)
    got = campaign.campaign_note_words(spark, data_dir).collect()
    assert {r.word: (r.contacts, r.subscribers) for r in got} == {w: (len(v), sum(v)) for w, v in words.items()}
    for r in got:
        n, s, total = r.contacts, r.subscribers, len(notes)
        seen = np.array([[s, n - s], [subscribed - s, total - subscribed - n + s]], float)
        expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / total
        ratio = 2 * sum(o * np.log(o / e) for o, e in zip(seen.flat, expected.flat, strict=True) if o)
        assert r.expected == pytest.approx(expected[0, 0])
        assert r.association == pytest.approx(-ratio if s < expected[0, 0] - 1e-9 else ratio, rel=1e-6, abs=1e-6)


def test_score_reasons_add_up(spark, small_dir):
    rows = campaign.campaign_score_reasons(spark, small_dir).toPandas()
    scores = campaign.campaign_score_contacts(spark, small_dir).toPandas()
    assert sorted(zip(rows.contact_id, rows.probability)) == sorted(zip(scores.contact_id, scores.probability))
    parts = np.array([[c[f] for f in campaign.SPEC.features] for c in rows.contributions])
    odds, p = rows.base + parts.sum(axis=1), rows.probability
    np.testing.assert_allclose(1 / (1 + np.exp(-odds)), p, rtol=1e-6, atol=1e-12)
    # Chances that round to 1 have no finite log-odds of their own.
    inner = p.between(1e-9, 1 - 1e-9)
    np.testing.assert_allclose(odds[inner], np.log(p / (1 - p))[inner], rtol=1e-6, atol=1e-6)
    np.testing.assert_allclose(parts.mean(axis=0), 0, atol=1e-6)
    assert all(max(sorted(c), key=c.get) == top for c, top in zip(rows.contributions, rows.top_feature))
    values = duck(small_dir).execute("SELECT DISTINCT contact_id, job FROM campaign_contacts").df().merge(rows, on="contact_id")
    assert values.assign(part=[c["job"] for c in values.contributions]).groupby("job").part.nunique().max() == 1


def test_csv_keeps_any_character(spark, tmp_path):
    texts = ["a\rb", "a\r\nb", "a\nb", "\\", '\\"', '"', " x ", "a,b", "#x", "été", "\t", None, "'"]
    write_csv(spark.createDataFrame([(t, "0") for t in texts], "a string, b string"), str(tmp_path / "csv"))
    assert _bag(read_csv(spark, str(tmp_path / "csv"), infer_types=False).collect()) == Counter((t, "0") for t in texts)


def test_samples_survive_files(spark, data_dir):
    want = Counter()
    parsed = sparse._parsed(spark, data_dir).where("well_formed").collect()
    width = max((i + 1 for r in parsed for i in r.idx), default=0)
    want.update((r.label, width, tuple(r.idx), tuple(r.value)) for r in parsed)
    got = sparse.sparse_files_loaded(spark, data_dir).collect()
    assert Counter((r.label, r.width, tuple(r.indices), tuple(r["values"])) for r in got) == want


def test_call_list_ranks_open_clients(spark, small_dir):
    scores = {r.contact_id: r.probability for r in campaign.campaign_score_contacts(spark, small_dir).collect()}
    clients = {}
    for contact, client, y in duck(small_dir).execute("SELECT contact_id, client_id, y FROM campaign_contacts").fetchall():
        clients.setdefault(client, set()).add((contact, y == 1))
    want = []
    for client, rows in clients.items():
        chances = [scores[c] for c, _ in rows if c in scores]
        if chances and not any(y for _, y in rows):
            want.append((-max(chances), client, len({c for c, _ in rows})))
    got = campaign.campaign_call_list(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [(-r.probability, r.client_id, r.contacts) for r in got] == sorted(want)


def test_current_answers_are_the_latest(spark, small_dir):
    answers = requests.score_requests_batch(spark, small_dir).collect()
    want = {}
    for r in answers:
        want.setdefault(r.request_id, {})[r.received_at] = r
    got = requests.request_current_answers(spark, small_dir).collect()
    assert len(got) == len(want)
    for r in got:
        last = want[r.request_id][max(want[r.request_id])]
        assert r.arrivals == len(want[r.request_id])
        assert (r.received_at, r.target, r.accepted, r.reason, r.prediction) == (
            last.received_at, last.target, last.accepted, last.reason, last.prediction
        )


def test_drift_compares_requests_with_training(spark, data_dir):
    got = {(r.target, r.feature): r for r in requests.request_training_drift(spark, data_dir).collect()}
    assert len(got) == 36
    asked = requests.request_lines_parsed(spark, data_dir).where("target = 'campaign' and text is not null").collect()
    rows = campaign.campaign_complete_rows(spark, data_dir).toPandas()
    jobs, trained = Counter(r.text for r in asked if r.field == "job"), Counter(rows["job"])
    n, m = sum(jobs.values()), sum(trained.values())
    row = got["campaign", "job"]
    assert (row.train_rows, row.request_rows, row.shift) == (m, n, None)
    assert row.distance == pytest.approx(sum(abs(jobs[v] / n - trained[v] / m) for v in jobs | trained) / 2)
    ages = [r.number for r in asked if r.field == "age" and r.number is not None]
    row = got["campaign", "age"]
    assert (row.train_rows, row.request_rows, row.distance) == (m, len(ages), None)
    assert row.shift == pytest.approx((sum(ages) / len(ages) - rows["age"].mean()) / rows["age"].std())


def test_percentiles_are_found_within_steps(spark):
    rng = np.random.default_rng(3)
    # Made-up delays: many in one step, negative ones, few groups.
    rows = [(t, int(d)) for t in ("a", None) for d in np.append(rng.normal(5e5, 2e5, 400), rng.integers(-(10**7), 10**8, 60))]
    table = spark.createDataFrame(rows, "target string, delay long").groupBy("target", "delay").count()
    counts = table.selectExpr("target", "timestamp '2026-01-01' hour", "delay", "count n", "0L retries")
    for step in (1, 1_000_000):
        for row in requests.delay_profile(counts, step).collect():
            delays = [d / 1e6 for t, d in rows if t == row["target"]]
            expected = np.quantile(delays, [0.5, 0.95], method="inverted_cdf").tolist()
            assert [row["median_delay_s"], row["p95_delay_s"]] == expected and row["requests"] == 460
