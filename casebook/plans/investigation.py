"""Record search across linked tables: narrowing down people of interest.

The tables describe incident ``reports`` (date as a yyyymmdd integer, type,
city, description), ``person`` (id, name, license_id, address_number,
address_street_name, ssn), ``interview`` (person_id, transcript), gym
``club_member`` (id, person_id, membership_status) and ``club_checkin``
(membership_id, check_in_date), driving ``license`` (id, age, height,
eye_color, hair_color, gender, plate_number, car_make, car_model), event
``event_checkin`` (person_id, event, date) and ``income`` (ssn,
annual_income).

Each search is a filter or a chain of joins; results feed later searches as
DataFrames (semi-joins), never as values copied through the driver.  Text
fragments match case-insensitively and literally ('%' and '_' are plain
characters).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON_COLUMNS = ("id", "name", "license_id", "address_number", "address_street_name", "ssn")


def contains_ci(column: str | Column, fragment: str) -> Column:
    """Case-insensitive literal substring test."""
    value = F.col(column) if isinstance(column, str) else column
    return F.lower(value).contains(fragment.lower())


def starts_with_ci(column: str, prefix: str) -> Column:
    """Case-insensitive literal prefix test."""
    return F.lower(F.col(column)).startswith(prefix.lower())


def search_reports(reports: DataFrame, date: int, kind: str, city: str) -> DataFrame:
    """date, type, city, description of reports matching all three exactly."""
    return reports.filter(
        (F.col("date") == date) & (F.col("type") == kind) & (F.col("city") == city)
    ).select("date", "type", "city", "description")


def street_ends(person: DataFrame, street_fragment: str) -> DataFrame:
    """People at the lowest and highest house number of the matching streets, ties kept.

    One aggregation finds both extremes; the matching people are then
    semi-joined with those (at most two) numbers, so no window or self-join
    over all people is needed and each person appears once.
    """
    matching = person.filter(contains_ci("address_street_name", street_fragment))
    extremes = matching.agg(
        F.array(F.min("address_number"), F.max("address_number")).alias("ends")
    ).select(F.explode("ends").alias("address_number"))
    return matching.join(extremes, "address_number", "left_semi").select(*PERSON_COLUMNS)


def search_person(person: DataFrame, name_fragment: str, street_fragment: str) -> DataFrame:
    """People whose name and street contain the fragments."""
    return person.filter(
        contains_ci("name", name_fragment) & contains_ci("address_street_name", street_fragment)
    ).select(*PERSON_COLUMNS)


def witness_interviews(interview: DataFrame, witnesses: Sequence[DataFrame]) -> DataFrame:
    """person_id, transcript of every interview of anyone in ``witnesses``.

    ``witnesses`` are person search results; their ids are united without
    duplicates and semi-joined, so each interview row appears once however
    many searches found its person.
    """
    ids = witnesses[0].select("id")
    for more in witnesses[1:]:
        ids = ids.union(more.select("id"))
    ids = ids.distinct()
    return interview.join(ids, interview["person_id"] == ids["id"], "left_semi").select(
        "person_id", "transcript"
    )


def interview_by_id(interview: DataFrame, person_id: int) -> DataFrame:
    """person_id, transcript of one person; repeated rows stay repeated."""
    return interview.filter(F.col("person_id") == person_id).select("person_id", "transcript")


def checkin_funnel(
    checkins: DataFrame,
    members: DataFrame,
    person: DataFrame,
    license: DataFrame,
    date: int,
    prefix: str,
    status: str,
    plate_fragment: str,
) -> DataFrame:
    """membership_id, person_id, name, plate_number.

    Memberships seen on ``date`` whose id starts with ``prefix``, narrowed
    to members of ``status`` whose car plate contains ``plate_fragment``.
    The date filter reaches the check-in scan, and the distinct memberships
    of one day are all that the later joins see.
    """
    return _funnel(checkins.filter(F.col("check_in_date") == date), members, person, license,
                   prefix, status, plate_fragment)


def _funnel(checkins: DataFrame, members: DataFrame, person: DataFrame, license: DataFrame,
            prefix: str, status: str, plate_fragment: str) -> DataFrame:
    seen = checkins.filter(starts_with_ci("membership_id", prefix)).select("membership_id").distinct()
    qualified = members.filter(F.col("membership_status") == status).select(
        F.col("id").alias("membership_id"), "person_id"
    )
    people = person.select(F.col("id").alias("person_id"), "name", "license_id")
    plates = license.filter(contains_ci("plate_number", plate_fragment)).select(
        F.col("id").alias("license_id"), "plate_number"
    )
    return (
        seen.join(qualified, "membership_id")
        .join(people, "person_id")
        .join(plates, "license_id")
        .select("membership_id", "person_id", "name", "plate_number")
    )


def repeat_attendees(
    event_checkins: DataFrame,
    person: DataFrame,
    license: DataFrame,
    event: str,
    start: int,
    end: int,
    times: int,
    gender: str,
    make_fragment: str,
    hair_color: str | None = None,
    model_fragment: str | None = None,
) -> DataFrame:
    """person_id, name, check_ins, gender, car_make.

    People with exactly ``times`` check-ins to ``event`` between ``start``
    and ``end`` (yyyymmdd, inclusive), narrowed by gender and car make, and
    by hair colour and car model where given.
    Check-ins are counted per person with partial aggregation before the
    shuffle, then filtered like a HAVING clause.
    """
    return _regulars(event_checkins.filter(F.col("event") == event), person, license, start, end, times,
                     gender, make_fragment, hair_color, model_fragment)


def _regulars(event_checkins: DataFrame, person: DataFrame, license: DataFrame, start: int, end: int,
              times: int, gender: str, make_fragment: str, hair_color: str | None = None,
              model_fragment: str | None = None) -> DataFrame:
    """People with exactly ``times`` check-ins to one event; a row for each such event."""
    counts = (
        event_checkins.filter(F.col("date").between(start, end))
        .groupBy("event", "person_id")
        .agg(F.count(F.lit(1)).alias("check_ins"))
        .filter(F.col("check_ins") == times)
    )
    people = person.select(F.col("id").alias("person_id"), "name", "license_id")
    wanted = (F.col("gender") == gender) & contains_ci("car_make", make_fragment)
    if hair_color is not None:
        wanted &= F.col("hair_color") == hair_color
    if model_fragment is not None:
        wanted &= contains_ci("car_model", model_fragment)
    cars = license.filter(wanted).select(F.col("id").alias("license_id"), "gender", "car_make")
    return (
        counts.join(people, "person_id")
        .join(cars, "license_id")
        .select("person_id", "name", "check_ins", "gender", "car_make")
    )


PROFILE_COLUMNS = (
    "id", "ssn", "name", "gender", "address_number", "address_street_name", "age", "height",
    "eye_color", "hair_color", "license_id", "plate_number", "car_make", "car_model",
    "annual_income",
)


def _profile_of(listed: DataFrame, license: DataFrame, income: DataFrame,
                keep: Sequence[str] = ()) -> DataFrame:
    cars = license.select(
        F.col("id").alias("license_id"), "age", "height", "eye_color", "hair_color", "gender",
        "plate_number", "car_make", "car_model",
    )
    return (
        listed.join(cars, "license_id", "left")
        .join(income.select("ssn", "annual_income"), "ssn", "left")
        .select(*keep, *PROFILE_COLUMNS)
    )


def profiles(person: DataFrame, license: DataFrame, income: DataFrame, people: DataFrame) -> DataFrame:
    """Full profile of the persons whose ids are in ``people`` (column ``id``).

    Licence and income fields are NULL without a match.
    """
    return _profile_of(person.join(people.select("id"), "id", "left_semi"), license, income)


def profiles_by_id(person: DataFrame, license: DataFrame, income: DataFrame,
                   ids: Sequence[int]) -> DataFrame:
    """Full profile of the persons with the listed ids."""
    return _profile_of(person.filter(F.col("id").isin(*ids)), license, income)


def case_file(
    tables: dict[str, DataFrame],
    report: tuple[int, str, str],
    street_fragment: str,
    name_fragment: str,
    gym: tuple[str, str, str],
    event: tuple[int, int, int, str, str],
) -> DataFrame:
    """The whole investigation, each search feeding the next.

    1. the incident reports of ``report`` (date, type, city) open the case;
       without one there are no witnesses;
    2. witnesses are the people of the street-end and name searches who gave
       an interview;
    3. suspects are gym members of ``gym`` (id prefix, status, plate
       fragment) who checked in on a day when a witness did;
    4. regulars of any event that a suspect attended, by ``event`` (start,
       end, times, gender, make fragment), may stand behind them;
    5. suspects and regulars are profiled.

    Returns one profile row per person of interest with ``lead`` (the search
    that found them), ``interviews`` (their interview rows) and the number
    of ``reports`` and ``witness_interviews`` the case rests on.  Every step
    hands its keys to the next as a semi-join.
    """
    person, interview, license = tables["person"], tables["interview"], tables["license"]
    report_count = search_reports(tables["reports"], *report).agg(F.count(F.lit(1))).scalar()
    told = witness_interviews(
        interview, [street_ends(person, street_fragment), search_person(person, name_fragment, street_fragment)]
    ).filter(report_count > 0)

    checkins = tables["club_checkin"]
    witness_cards = tables["club_member"].join(told, "person_id", "left_semi").select(
        F.col("id").alias("membership_id"))
    days = checkins.join(witness_cards, "membership_id", "left_semi").select("check_in_date").distinct()
    suspects = _funnel(checkins.join(days, "check_in_date", "left_semi"), tables["club_member"], person, license,
                       *gym).select(F.col("person_id").alias("id"), F.lit("checkin_funnel").alias("lead"))

    visits = tables["event_checkin"]
    events = visits.join(suspects.select(F.col("id").alias("person_id")), "person_id", "left_semi").select(
        "event").distinct()
    regulars = _regulars(visits.join(events, "event", "left_semi"), person, license, *event).select(
        F.col("person_id").alias("id"), F.lit("repeat_attendee").alias("lead"))

    leads = suspects.unionByName(regulars).distinct()
    said = interview.withColumnRenamed("person_id", "id").join(leads, "id", "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("interviews"))
    return (
        _profile_of(leads.join(person, "id"), license, tables["income"], keep=["lead"])
        .join(said, "id", "left")
        .select(
            "lead", *PROFILE_COLUMNS,
            F.coalesce(F.col("interviews"), F.lit(0)).alias("interviews"),
            report_count.alias("reports"),
            told.agg(F.count(F.lit(1))).scalar().alias("witness_interviews"),
        )
    )


def described_people(person: DataFrame, license_: DataFrame, income: DataFrame, gender: str, height: tuple[int, int],
                     hair_color: str, make_fragment: str, model_fragment: str) -> DataFrame:
    """People whose driving licence fits a description, with their income if it is known.

    ``height`` holds the least and the greatest height, both included.  A
    missing value fits no description.
    """
    fits = license_.filter(
        (F.col("gender") == gender) & F.col("height").between(*height) & (F.col("hair_color") == hair_color)
        & contains_ci("car_make", make_fragment) & contains_ci("car_model", model_fragment)
    ).select(F.col("id").alias("license_id"), "gender", "height", "hair_color", "car_make", "car_model")
    return person.join(fits, "license_id").join(income.select("ssn", "annual_income"), "ssn", "left").select(
        F.col("id").alias("person_id"), "name", "gender", "height", "hair_color", "car_make", "car_model", "annual_income")
