"""Four-pass matching against all pairs, and date layouts found from the data; people and texts are made up."""

import datetime as dt
import random
import re

import pytest

from storeloom.functions.dates import standardise_date_texts
from storeloom.plans.assortment import forecast_units
from storeloom.plans.identity_passes import match_in_passes

SHOPPERS = (
    "record_id long, source_system string, customer_id long, loyalty_card_number string, account_id long, full_name string, "
    "email string, email_md5 string, phone string"
)


def _pairs(name):
    return {w[i : i + 2] for w in re.split(r"[\s,]+", (name or "").lower()) for i in range(len(w) - 1)}


def test_four_passes_equal_all_pairs(spark):
    pick = random.Random(4)
    names = ["Ann Lee", "LEE, Ann", "Anne Lee", "Ann Leeds", "Bo", "A B", None, "Carla Fox", "Karla Fox", "carla  foxx", "Dora Day"]
    rows = [
        (i, "POS", pick.choice([None] * 5 + [7, 8]), pick.choice([None] * 6 + [" l1", "L1 ", ""]), None, pick.choice(names),
         pick.choice([None] * 6 + ["a@x.org", " A@X.org"]), None, pick.choice([None, "0700000001", "+44 700000001", "0700000002"]))
        for i in range(70)
    ]
    phone = {None: None, "0700000001": 1, "+44 700000001": 1, "0700000002": 2}
    links = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0]:
                continue
            same = lambda f: f(a) and f(a) == f(b)
            alike = len(_pairs(a[5]) & _pairs(b[5])) / max(1, len(_pairs(a[5]) | _pairs(b[5])))
            if same(lambda r: r[2]):
                found = (1, -1.0)
            elif same(lambda r: (r[3] or "").strip().upper()):
                found = (2, -1.0)
            elif same(lambda r: (r[6] or "").strip().lower()):
                found = (3, -1.0)
            elif same(lambda r: phone[r[8]]) and alike >= 0.6:
                found = (4, -alike)
            else:
                continue
            links.setdefault(a[0], {})[b[0]] = found
    group = {r[0]: r[0] for r in rows}
    for a, others in links.items():
        for b in others:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = {r.record_id: r for r in match_in_passes(spark.createDataFrame(rows, SHOPPERS)).collect()}
    assert len(got) == len(rows)
    for i, r in got.items():
        match_pass, confidence = min(links[i].values()) if i in links else (None, None)
        assert (r.entity_id, r.match_pass) == (group[i], match_pass)
        assert r.match_confidence == (pytest.approx(-confidence) if confidence else None)


def test_columns_show_the_order_of_their_dates(spark):
    texts = {
        "day first": ["03/04/2024", "25/12/2024", "31/02/2024"],
        "month first": ["03.04.2024", "12.25.2024", None],
        "either": ["03/04/2024", "05/05/2024"],
        "mixed": ["25/12/2024", "12/25/2024"],
        "plain": ["2024-02-29", "20240229", "29 Feb 2024", "Feb 2024", "2024-02-30", ""],
    }
    rows = spark.createDataFrame([(c, t) for c, held in texts.items() for t in held], "source_column string, date_text string")
    got = {(r.source_column, r.date_text): (str(r.date_iso), r.status) for r in standardise_date_texts(rows).collect()}
    leap, unknown, ambiguous = ("2024-02-29", "PARSED"), ("None", "UNKNOWN"), ("None", "AMBIGUOUS")
    assert got == {
        ("day first", "03/04/2024"): ("2024-04-03", "PARSED"), ("day first", "25/12/2024"): ("2024-12-25", "PARSED"), ("day first", "31/02/2024"): unknown,
        ("month first", "03.04.2024"): ("2024-03-04", "PARSED"), ("month first", "12.25.2024"): ("2024-12-25", "PARSED"), ("month first", None): unknown,
        ("either", "03/04/2024"): ambiguous, ("either", "05/05/2024"): ("2024-05-05", "PARSED"),
        ("mixed", "25/12/2024"): ambiguous, ("mixed", "12/25/2024"): ambiguous,
        ("plain", "2024-02-29"): leap, ("plain", "20240229"): leap, ("plain", "29 Feb 2024"): leap,
        ("plain", "Feb 2024"): unknown, ("plain", "2024-02-30"): unknown, ("plain", ""): unknown,
    }


def test_forecast_learns_from_earlier_dates_only(spark):
    """Sales double at weekends and triple in the campaign; a campaign a year would otherwise spoil September."""
    start, last = dt.date(2024, 5, 1), dt.date(2024, 9, 14)

    def units(day, base):
        campaign = dt.date(2024, 8, 8) <= day <= dt.date(2024, 8, 28)
        return base * (2 if day.weekday() > 4 else 1) * (3 if campaign else 1)

    days = [start + dt.timedelta(n) for n in range((last - start).days + 1)]
    rows = [(d, day, units(day, base)) for d, base in (("Home", 10), ("Toys", 4)) for day in days]
    schema = "department string, date_iso date, units long"
    departments = spark.createDataFrame([("Home",), ("Toys",), ("New",)], "department string")
    got = {(r.department, r.date_iso): r for r in forecast_units(spark.createDataFrame(rows, schema), departments).collect()}
    assert len(got) == 3 * 14 and all(r.forecast_units == r.actual_units == r.naive_units == 0 for (d, _), r in got.items() if d == "New")
    for (department, day), r in got.items():
        if department != "New":
            assert abs(r.forecast_units - r.actual_units) < 0.1 * r.actual_units
            week = dt.date(2024, 8, 25) + dt.timedelta((day - dt.date(2024, 9, 1)).days % 7)
            assert r.naive_units == units(week, 10 if department == "Home" else 4)
    changed = [(d, day, 0 if day > dt.date(2024, 9, 1) else n) for d, day, n in rows] + [("Home", last, 1)]
    changed = [r for r in changed if r != ("Home", last, 0)]
    again = {(r.department, r.date_iso): r.forecast_units for r in forecast_units(spark.createDataFrame(changed, schema), departments).collect()}
    assert again == {k: r.forecast_units for k, r in got.items()}
