"""Jobs on tables in their stored layout: an investigation database and a wide CSV extract.

Every name, plate and transcript below is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from casebook.jobs import indicators as indicator_jobs
from casebook.jobs import investigation as inv_jobs


@pytest.fixture(scope="module")
def database(spark):
    folder = tempfile.mkdtemp(prefix="case-db-")
    rows = {
        "crime_scene_report": ([(20220304, "arson", "Two witnesses saw it.", "Port Marrow")],
                               "date int, type string, description string, city string"),
        "person": ([(1, "Ann Low", 11, 1, "Harbor Drive", 501), (2, "Bo High", 12, 90, "Harbor Drive", 502),
                    (6, "Flo Gym", 16, 3, "Elm", 506), (8, "Hal Event", 18, 5, "Elm", 508)],
                   "id int, name string, license_id int, address_number int, address_street_name string, ssn int"),
        "interview": ([(2, "I heard a shot."), (6, "Not me.")], "person_id int, transcript string"),
        "get_fit_now_member": ([("70K01", 6, "Flo Gym", 20160101, "gold"), ("31C05", 2, "Bo High", 20170101, "silver")],
                               "id string, person_id int, name string, membership_start_date int, "
                               "membership_status string"),
        "get_fit_now_check_in": ([("70K01", 20220226, 1600, 1730), ("31C05", 20220226, 1500, 1700)],
                                 "membership_id string, check_in_date int, check_in_time int, check_out_time int"),
        "drivers_license": ([(16, 30, 70, "brown", "red", "male", "QX71", "Skoda", "Fabia"),
                             (18, 65, 66, "green", "red", "female", "AAA1", "Volvo", "V60")],
                            "id int, age int, height int, eye_color string, hair_color string, gender string, "
                            "plate_number string, car_make string, car_model string"),
        "facebook_event_checkin": ([(8, 1, "Concert", 20211105)] * 3 + [(6, 1, "Concert", 20211105)],
                                   "person_id int, event_id int, event_name string, date int"),
        "income": ([(508, 87500)], "ssn int, annual_income int"),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_searches_on_the_stored_tables(spark, database):
    assert inv_jobs.search_reports(spark, database, 20220304, "arson", "Port Marrow").count() == 1
    assert sorted(r.id for r in inv_jobs.street_ends(spark, database, "harbor").collect()) == [1, 2]
    assert [r.person_id for r in inv_jobs.witness_interviews(spark, database, "harbor", "high").collect()] == [2]
    funnel = inv_jobs.checkin_funnel(spark, database, 20220226, "70k", "gold", "qx7").collect()
    assert [(r.membership_id, r.person_id) for r in funnel] == [("70K01", 6)]
    attendees = inv_jobs.repeat_attendees(spark, database, "Concert", 20211101, 20211130, 3, "female", "vol")
    assert [r.person_id for r in attendees.collect()] == [8]
    assert inv_jobs.profiles(spark, database, [8]).first().annual_income == 87500
    case = inv_jobs.case_file(spark, database, (20220304, "arson", "Port Marrow"), "harbor", "high",
                              ("70k", "gold", "qx7"), (20211101, 20211130, 3, "female", "vol")).collect()
    assert sorted((r.lead, r.id) for r in case) == [("checkin_funnel", 6), ("repeat_attendee", 8)]


def test_indicator_trends_from_a_wide_csv(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tb-"), "extract.csv")
    with open(path, "w") as f:
        f.write("country,g_whoregion,year,e_inc_100k,e_pop_num,e_mort_100k\n")
        f.write("A,AFR,2020,10,100,NA\n")
        f.write("B,AFR,2020,11,200,4\n")
        f.write("C,EUR,2021,NA,300,\n")
    trends = {(r.region, r.year): r.avg_e_inc_100k for r in indicator_jobs.incidence_trend(spark, path).collect()}
    assert trends == {("AFR", 2020): 10.5, ("EUR", 2021): None}
    mortality = {(r.region, r.year): r.avg_e_mort_100k
                 for r in indicator_jobs.mortality_trend(spark, path).collect()}
    assert mortality == {("AFR", 2020): 4.0, ("EUR", 2021): None}
    span = indicator_jobs.year_span(spark, path).first()
    assert (span.min_year, span.max_year) == (2020, 2021)
