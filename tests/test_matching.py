"""All student and contact records in these tests are synthetic."""

import datetime
import itertools
import random
from collections import defaultdict

import pytest

from rosterspark import Delivery, Roster
from rosterspark.definitions import render_definition
from rosterspark.matching.duplicates import duplicate_candidates
from rosterspark.matching.linkage import link_students
from rosterspark.matching.queries import student_record_linkage
from rosterspark.matching.sections import find_similar_sections
from rosterspark.session import run_concurrently
from tests.support import assert_same_rows, make_df, rows, run_sql

STUDENT_COLUMNS = "student_number legal_first_name legal_surname date_of_birth school_number previous_school_number grade"
CONTACT_COLUMNS = "student_number first_name last_name email_address"


def table(spark, columns, records):
    schema = ", ".join(
        ["row_no bigint", *(f"{name} string" for name in columns.split())]
    )
    return make_df(
        spark, schema, [(row_no, *record) for row_no, record in enumerate(records)]
    )


def test_signatures_find_the_same_duplicates_as_direct_comparison(spark, odd_tables):
    actual_df = duplicate_candidates(
        Roster.from_tables(spark, odd_tables), few_spellings=0
    )
    assert_same_rows(
        actual_df,
        run_sql(odd_tables, render_definition("duplicate_student_candidates")),
    )


def test_sections_match_only_at_or_above_similarity_threshold(spark):
    enrollments = []
    for group in range(300):
        students = ["placeholder", *(f"{group}-{i}" for i in range(9))]
        sections = {
            "full": students,
            "copy": students * 2,
            "near": students[:8],
            "far": students[3:],
        }
        sections |= {"tiny": students[:4], "tiny-copy": students[:4]}
        enrollments += [
            (f"{group}-{name}", student)
            for name, members in sections.items()
            for student in members
        ]
    schedule = table(spark, "master_timetable_id student_id", enrollments)

    actual = rows(
        find_similar_sections(
            Roster(Delivery.from_frames(spark, {"student_schedule": schedule}))
        )
    )
    exact_pairs = {(f"{group}-copy", f"{group}-full", 10, 1.0) for group in range(300)}
    near_pairs = {
        (f"{group}-{name}", f"{group}-near", 8, 0.8)
        for group in range(300)
        for name in ("copy", "full")
    }
    assert len(actual) == len(set(actual))
    assert exact_pairs <= set(actual) <= exact_pairs | near_pairs
    assert len(near_pairs.intersection(actual)) >= 0.98 * len(near_pairs)


class SyntheticPopulation:
    """Synthetic families with siblings, twins, namesakes and duplicate registrations with data entry errors.

    ``same`` and ``apart`` map each scenario to its matching and non-matching student number pairs, respectively.
    """

    def __init__(self, contact_retention_rate):
        self.chance = random.Random(7)
        self.students = []
        self.contacts = []
        self.child_of = {}
        self.same = defaultdict(list)
        self.apart = defaultdict(list)
        for family_id in range(2000):
            surname = self.name(3)
            school = str(self.chance.randrange(30))
            contact = (self.name(2), surname, f"family{family_id}@example.org")
            for _ in range(self.chance.choice([1, 1, 2])):
                month, day = self.chance.sample(range(1, 13), 2)
                dob = datetime.date(self.chance.randrange(2008, 2020), month, day)
                record = [
                    self.name(2),
                    surname,
                    str(dob),
                    school,
                    None,
                    str(2021 - dob.year),
                ]
                if self.chance.random() < 0.08:
                    self.register_two_children(record, contact)
                    continue
                number = self.register(record, contact)
                if self.chance.random() < 0.12:
                    case, duplicate = self.again(record)
                    duplicate_contact = (
                        contact
                        if self.chance.random() < contact_retention_rate
                        else None
                    )
                    self.same[case].append(
                        (number, self.register(duplicate, duplicate_contact, number))
                    )

    def name(self, num_syllables):
        letter_groups = ("bcdfghklmnprstvz", "aeiou", "lmnrs")
        return "".join(
            self.chance.choice(letters)
            for _ in range(num_syllables)
            for letters in letter_groups
        )

    def register_two_children(self, record, contact):
        first, last, dob, school, _, grade = record
        unrelated_contact = (self.name(2), last, f"{self.name(3)}@example.org")
        cases = {
            "twins": (first, "x" + self.name(2), school, contact),
            "twins with rhyming names": (first, "x" + first[1:], school, contact),
            "twins with two common names": ("daniel", "daniela", school, contact),
            "namesakes": (first, first, f"{school}b", unrelated_contact),
        }
        case = self.chance.choice(list(cases))
        name_a, name_b, school_b, contact_b = cases[case]
        number = self.register([name_a, *record[1:]], contact)
        self.apart[case].append(
            (
                number,
                self.register([name_b, last, dob, school_b, None, grade], contact_b),
            )
        )

    def again(self, record):
        first, last, dob, school, _, grade = record
        next_day = str(datetime.date.fromisoformat(dob) + datetime.timedelta(days=1))
        transfer_schools = (f"{school}b", self.chance.choice([school, school, None]))
        cases = {
            "no slip": (first.upper(), last, dob, *transfer_schools),
            "first name": (first[:-1], last, dob, *transfer_schools),
            "first name, same school": (first[:3] + first[4:], last, dob, school, None),
            "last name": (first, last + "e", dob, *transfer_schools),
            "both names": (first[1:], last[:-1], dob, f"{school}b", school),
            "names swapped": (last, first, dob, *transfer_schools),
            "a day later": (first, last, next_day, *transfer_schools),
            "day and month swapped": (
                first,
                last,
                f"{dob[:4]}-{dob[8:]}-{dob[5:7]}",
                *transfer_schools,
            ),
        }
        (case,) = self.chance.choices(list(cases), [6, 3, 2, 3, 1, 1, 1, 1])
        return case, [*cases[case], grade]

    def register(self, record, contact, child_id=None):
        number = f"{self.chance.randrange(10**9):09}"
        self.students.append((number, *record))
        self.contacts += [(number, *contact)] if contact else []
        self.child_of[number] = child_id or number
        return number

    def link(self, spark, renumber=str):
        """Apply ``renumber`` (its own inverse), run linkage and map each original student number to its child ID."""
        tables = {
            role: table(
                spark,
                columns,
                [(renumber(number), *fields) for number, *fields in records],
            )
            for role, columns, records in (
                ("student_demographic", STUDENT_COLUMNS, self.students),
                ("emergency_contacts", CONTACT_COLUMNS, self.contacts),
            )
        }
        linked = rows(link_students(Roster(Delivery.from_frames(spark, tables))))
        return {renumber(number): child_id for number, child_id, *_ in linked}


def duplicate_pairs(child_ids):
    clusters = defaultdict(list)
    for number, child_id in sorted(child_ids.items()):
        clusters[child_id].append(number)
    return {
        pair
        for cluster in clusters.values()
        for pair in itertools.combinations(cluster, 2)
    }


@pytest.mark.parametrize("keeps_contacts", [0.0, 0.8])
def test_linkage_matches_duplicate_registrations_but_not_twins(spark, keeps_contacts):
    dataset = SyntheticPopulation(keeps_contacts)
    # A duplicate registration at edit distance 1 from both twins must not merge them into one cluster.
    contact = ("Jo", "Abel", "jo@example.org")
    fields = ["Abel", "2012-03-14", "1", None, "9"]
    dataset.apart["twins"].append(
        (
            dataset.register(["Jayden", *fields], contact),
            dataset.register(["Kayden", *fields], contact),
        )
    )
    dataset.register(["Ayden", "Abel", "2012-03-14", "2", "1", "9"], None)

    child_ids = dataset.link(spark)
    predicted_pairs = duplicate_pairs(child_ids)
    true_pairs = duplicate_pairs(dataset.child_of)
    assert len(predicted_pairs & true_pairs) >= 0.99 * len(predicted_pairs)
    match_rates = {
        case: sum(child_ids[left] == child_ids[right] for left, right in pairs)
        / len(pairs)
        for case, pairs in (dataset.same | dataset.apart).items()
    }
    assert {
        case: match_rates[case] for case in dataset.same if match_rates[case] < 0.95
    } == {}
    assert {
        case: match_rates[case] for case in dataset.apart if match_rates[case] > 0
    } == {}


def test_linkage_is_invariant_to_student_renumbering(spark):
    dataset = SyntheticPopulation(0.8)
    contact = ("Jo", "Zedrick", "jo@example.org")
    for day in range(1, 10):
        fields = [f"2012-03-2{day}", "1", None, "9"]
        twin = dataset.register(["Emma", "Zedrick", *fields], contact)
        original, exact_duplicate = (
            dataset.register(["Olivia", "Zedrick", *fields], contact) for _ in range(2)
        )
        fuzzy_duplicate = dataset.register(
            ["Olivi", "Zedric", fields[0], "2", "1", "9"], contact
        )
        dataset.same["a twin"] += [
            (original, exact_duplicate),
            (original, fuzzy_duplicate),
        ]
        dataset.apart["a twin"].append((twin, fuzzy_duplicate))

    child_ids = dataset.link(spark)
    assert all(
        child_ids[left] == child_ids[right] for left, right in dataset.same["a twin"]
    )
    assert all(
        child_ids[left] != child_ids[right] for left, right in dataset.apart["a twin"]
    )
    assert duplicate_pairs(
        dataset.link(spark, lambda number: f"{10**9 - 1 - int(number):09}")
    ) == duplicate_pairs(child_ids)


def test_every_student_number_gets_one_identity(spark, all_tables):
    def check_linkage(tables_dir):
        linked = rows(student_record_linkage(spark, tables_dir))
        numbers = rows(
            run_sql(
                tables_dir, "SELECT DISTINCT student_number FROM student_demographic"
            )
        )
        assert sorted(row[0] for row in linked) == sorted(
            number for (number,) in numbers if (number or "").strip()
        )
        clusters = defaultdict(list)
        for number, child_id, _, _ in linked:
            clusters[child_id].append(number)
        for _, child_id, cluster_size, probability in linked:
            assert (child_id, cluster_size) == (
                min(clusters[child_id]),
                len(clusters[child_id]),
            )
            assert probability is None if cluster_size == 1 else 0.9 <= probability <= 1

    run_concurrently(spark, check_linkage, all_tables)
