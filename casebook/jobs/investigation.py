"""Record searches over an investigation database stored as Parquet tables.

The folder holds the database's tables under their own names
(``crime_scene_report``, ``person``, ``interview``, ``get_fit_now_member``,
``get_fit_now_check_in``, ``drivers_license``, ``facebook_event_checkin``,
``income``); each job reads only the tables its search needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans import event_log
from casebook.plans import investigation as inv
from casebook.sources.tables import read_table

# Stored table behind each table the searches use, with columns renamed to
# the names the searches expect.
SOURCES = {
    "reports": ("crime_scene_report", {}),
    "person": ("person", {}),
    "interview": ("interview", {}),
    "club_member": ("get_fit_now_member", {}),
    "club_checkin": ("get_fit_now_check_in", {}),
    "license": ("drivers_license", {}),
    "event_checkin": ("facebook_event_checkin", {"event_name": "event"}),
    "income": ("income", {}),
}


def tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight tables under the searches' names (read lazily)."""
    out = {}
    for name, (stored, renames) in SOURCES.items():
        df = read_table(spark, data_dir, stored)
        out[name] = df.select([F.col(c).alias(renames.get(c, c)) for c in df.columns])
    return out


def search_reports(spark: SparkSession, data_dir: str, date: int, kind: str, city: str) -> DataFrame:
    return inv.search_reports(tables(spark, data_dir)["reports"], date, kind, city)


def street_ends(spark: SparkSession, data_dir: str, street_fragment: str) -> DataFrame:
    return inv.street_ends(tables(spark, data_dir)["person"], street_fragment)


def search_person(spark: SparkSession, data_dir: str, name_fragment: str,
                  street_fragment: str) -> DataFrame:
    return inv.search_person(tables(spark, data_dir)["person"], name_fragment, street_fragment)


def witness_interviews(spark: SparkSession, data_dir: str, street_fragment: str,
                       name_fragment: str) -> DataFrame:
    t = tables(spark, data_dir)
    witnesses = [inv.street_ends(t["person"], street_fragment),
                 inv.search_person(t["person"], name_fragment, street_fragment)]
    return inv.witness_interviews(t["interview"], witnesses)


def checkin_funnel(spark: SparkSession, data_dir: str, date: int, prefix: str, status: str,
                   plate_fragment: str) -> DataFrame:
    t = tables(spark, data_dir)
    return inv.checkin_funnel(t["club_checkin"], t["club_member"], t["person"], t["license"],
                              date, prefix, status, plate_fragment)


def interview_by_id(spark: SparkSession, data_dir: str, person_id: int) -> DataFrame:
    return inv.interview_by_id(tables(spark, data_dir)["interview"], person_id)


def repeat_attendees(spark: SparkSession, data_dir: str, event: str, start: int, end: int,
                     times: int, gender: str, make_fragment: str,
                     hair_color: str | None = None, model_fragment: str | None = None) -> DataFrame:
    t = tables(spark, data_dir)
    return inv.repeat_attendees(t["event_checkin"], t["person"], t["license"],
                                event, start, end, times, gender, make_fragment, hair_color, model_fragment)


def profiles(spark: SparkSession, data_dir: str, ids: Sequence[int]) -> DataFrame:
    t = tables(spark, data_dir)
    return inv.profiles_by_id(t["person"], t["license"], t["income"], ids)


def case_file(spark: SparkSession, data_dir: str, report: tuple[int, str, str], street_fragment: str,
              name_fragment: str, gym: tuple[str, str, str],
              event: tuple[int, int, int, str, str]) -> DataFrame:
    """The whole chained investigation; see :func:`casebook.plans.investigation.case_file`."""
    return inv.case_file(tables(spark, data_dir), report, street_fragment, name_fragment, gym, event)


def described_people(spark: SparkSession, data_dir: str, gender: str, height: tuple[int, int], hair_color: str,
                     make_fragment: str, model_fragment: str) -> DataFrame:
    t = tables(spark, data_dir)
    return inv.described_people(t["person"], t["license"], t["income"], gender, height, hair_color, make_fragment, model_fragment)


def clue_ranking(spark: SparkSession, data_dir: str, words: Sequence[str]) -> DataFrame:
    return event_log.clue_ranking(tables(spark, data_dir)["interview"], words)


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits in the ``events`` log of ``data_dir``."""
    return event_log.visits(read_table(spark, data_dir, "events"))
