"""Record searches on a small made-up case: names, addresses, plates and
transcripts below are invented for the test."""

from __future__ import annotations

import pytest

from casebook.plans import investigation as inv

PERSON = "id bigint, name string, license_id bigint, address_number bigint, address_street_name string, ssn bigint"
LICENSE = ("id bigint, age int, height int, eye_color string, hair_color string, gender string, "
           "plate_number string, car_make string, car_model string")


@pytest.fixture(scope="module")
def t(spark):
    person = spark.createDataFrame([
        (1, "Ann Low", 11, 1, "Harbor Drive", 501),
        (2, "Bo High", 12, 9000, "Harbor Drive", 502),
        (3, "Cy High", 13, 9000, "harbor drive", 503),
        (4, "Di Mid", 14, 40, "Harbor Drive", 504),
        (5, "Ed Franklin", 15, 7, "Main 100%", 505),
        (6, "Flo Gym", 16, 3, "Elm", 506),
        (7, "Gus Gym", 17, 4, "Elm", 507),
        (8, "Hal Event", 18, 5, "Elm", 508),
        (9, "Ivy Event", 19, 6, "Elm", 509),
    ], PERSON)
    license = spark.createDataFrame([
        (16, 30, 70, "brown", "red", "male", "QX71", "Skoda", "Fabia"),
        (17, 31, 71, "blue", "black", "male", "ZZ9", "Ford", "Focus"),
        (18, 65, 66, "green", "red", "female", "AAA1", "Volvo", "V60"),
        (19, 66, 67, "green", "red", "female", "BBB2", "Volvo", "V60"),
    ], LICENSE)
    interview = spark.createDataFrame([
        (2, "I heard a shot."), (3, "I saw the gym bag."), (3, "I saw the gym bag."),
        (6, "Not me."), (5, "Nothing."),
    ], "person_id bigint, transcript string")
    members = spark.createDataFrame([
        ("70K01", 6, "gold"), ("70K02", 7, "gold"), ("12A01", 8, "silver"), ("31C05", 3, "silver"),
    ], "id string, person_id bigint, membership_status string")
    checkins = spark.createDataFrame([
        ("70K01", 20220226), ("70K01", 20220226), ("70K02", 20220226), ("12A01", 20220226),
        ("70K02", 20220227), ("31C05", 20220226),
    ], "membership_id string, check_in_date int")
    events = spark.createDataFrame(
        [(8, "Concert", 20211105)] * 3 + [(9, "Concert", 20211106)] * 3 + [(9, "Concert", 20211107)]
        + [(8, "Concert", 20211201)] + [(7, "Talk", 20211110)] * 3 + [(6, "Concert", 20211202)],
        "person_id bigint, event string, date int")
    income = spark.createDataFrame([(508, 87500), (501, 10)], "ssn bigint, annual_income bigint")
    reports = spark.createDataFrame([
        (20220304, "arson", "Port Marrow", "Two witnesses."), (20220304, "arson", "port marrow", "x"),
        (20220304, "theft", "Port Marrow", "y"),
    ], "date int, type string, city string, description string")
    return {"person": person, "license": license, "interview": interview, "club_member": members,
            "club_checkin": checkins, "event_checkin": events, "income": income, "reports": reports}


def test_reports_match_exactly(t):
    rows = inv.search_reports(t["reports"], 20220304, "arson", "Port Marrow").collect()
    assert [r.description for r in rows] == ["Two witnesses."]


def test_street_ends_keep_ties(t):
    ids = sorted(r.id for r in inv.street_ends(t["person"], "HARBOR").collect())
    assert ids == [1, 2, 3]
    assert inv.street_ends(t["person"], "nowhere").count() == 0


def test_person_search_is_literal(t):
    assert [r.id for r in inv.search_person(t["person"], "frank", "100%").collect()] == [5]
    assert inv.search_person(t["person"], "fr_nk", "main").count() == 0


def test_witness_interviews_once_per_row(t):
    witnesses = [inv.street_ends(t["person"], "harbor"), inv.search_person(t["person"], "high", "harbor")]
    rows = sorted(tuple(r) for r in inv.witness_interviews(t["interview"], witnesses).collect())
    assert rows == [(2, "I heard a shot."), (3, "I saw the gym bag."), (3, "I saw the gym bag.")]


def test_checkin_funnel(t):
    rows = [tuple(r) for r in inv.checkin_funnel(
        t["club_checkin"], t["club_member"], t["person"], t["license"], 20220226, "70k", "gold", "qx7").collect()]
    assert rows == [("70K01", 6, "Flo Gym", "QX71")]


def test_repeat_attendees_exact_count(t):
    rows = [tuple(r) for r in inv.repeat_attendees(
        t["event_checkin"], t["person"], t["license"], "Concert", 20211101, 20211130, 3, "female", "vol"
    ).collect()]
    assert rows == [(8, "Hal Event", 3, "female", "Volvo")]


def test_profiles(t):
    rows = {r.id: r for r in inv.profiles_by_id(t["person"], t["license"], t["income"], [8, 1]).collect()}
    assert rows[8].annual_income == 87500 and rows[8].car_make == "Volvo"
    assert rows[1].gender is None and rows[1].annual_income == 10


def test_repeat_attendees_by_hair_and_model(t):
    def found(**narrow):
        return inv.repeat_attendees(t["event_checkin"], t["person"], t["license"], "Concert", 20211101, 20211130,
                                    3, "female", "vol", **narrow).count()

    assert found(hair_color="red", model_fragment="v6") == 1
    assert found(hair_color="black") == found(model_fragment="x") == 0


def open_case(tables):
    return inv.case_file(tables, (20220304, "arson", "Port Marrow"), "harbor", "high",
                         ("70k", "gold", "qx7"), (20211101, 20211130, 3, "female", "vol"))


def test_case_file(t):
    case = open_case(t).collect()
    assert sorted((r.lead, r.id) for r in case) == [("checkin_funnel", 6), ("repeat_attendee", 8)]
    by_id = {r.id: r for r in case}
    assert by_id[6].interviews == 1 and by_id[8].interviews == 0
    assert all(r.reports == 1 and r.witness_interviews == 3 for r in case)


@pytest.mark.parametrize("table", ["reports", "interview", "club_member", "club_checkin", "event_checkin"])
def test_every_search_of_a_case_needs_the_one_before(t, table):
    leads = {r.lead for r in open_case({**t, table: t[table].limit(0)}).collect()}
    assert leads == ({"checkin_funnel"} if table == "event_checkin" else set())
