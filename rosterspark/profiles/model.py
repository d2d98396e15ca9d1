"""Immutable data model for profiles. Source headers are stored trimmed and lowercased."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column

from rosterspark.functions.grades import GRADE_CODES, grade_code
from rosterspark.functions.people import staff_role
from rosterspark.functions.templates import extract_placeholders
from rosterspark.sources.tables import (
    CLASS_INFO,
    CONTACTS,
    COURSES,
    DEMOGRAPHICS,
    SCHEDULE,
    STAFF_INFO,
)

STUDENTS = "Students"
STAFF = "Staff"
FAMILY = "Family"
CLASSES = "Classes"
ENROLLMENTS = "Enrollments"
ENTITIES = (STUDENTS, STAFF, FAMILY, CLASSES, ENROLLMENTS)

# The primary source role of each entity that is mapped row by row.
PEOPLE_ROLES: Mapping[str, str] = {
    STUDENTS: DEMOGRAPHICS,
    STAFF: STAFF_INFO,
    FAMILY: CONTACTS,
}

Transform = Callable[[Column], Column]


class ProfileError(ValueError):
    """A profile does not exist or cannot be used."""


@dataclass(frozen=True)
class FieldRule:
    """The mapping rule for one output field.

    ``parts`` names the source headers of a composite field, such as a class name.
    """

    column: str | None = None
    transform: str | None = None
    constant: str | None = None
    template: str | None = None
    academic_year: bool = False
    append_year: bool = False
    parts: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class EntityMapping:
    """An entity's source files by role, and its field rules in output order."""

    sources: Mapping[str, str] = field(default_factory=dict)
    fields: Mapping[str, FieldRule] = field(default_factory=dict)

    @property
    def files(self) -> list[str]:
        """The source files. The entity is skipped if the first one is empty."""
        return list(self.sources.values())


@dataclass(frozen=True)
class Profile:
    """District-specific export configuration."""

    name: str
    entities: Mapping[str, EntityMapping]
    year_sources: Mapping[str, str] = field(default_factory=dict)
    homeroom_grades: tuple[str, ...] = ()
    grade_codes: Mapping[str, str] = field(default_factory=lambda: GRADE_CODES)
    user_transforms: Mapping[str, Transform] = field(default_factory=dict)

    def with_transform(self, name: str, transform: Transform) -> "Profile":
        """Return a copy with ``transform`` registered as ``name`` for use in field rules. Also accepts pandas UDFs."""
        return replace(self, user_transforms={**self.user_transforms, name: transform})

    @property
    def transforms(self) -> Mapping[str, Transform]:
        """The built-in and registered transforms by name."""
        built_in = {
            "grade_to_ceds": partial(grade_code, codes=self.grade_codes),
            "map_role": staff_role,
        }
        return {**built_in, **self.user_transforms}

    def entity(self, name: str) -> EntityMapping:
        """Return an entity's mapping, or an empty mapping if the profile omits the entity."""
        return self.entities.get(name, EntityMapping())

    def rule(self, entity: str, field_name: str) -> FieldRule:
        """Return a field's rule, or an empty rule if the profile omits the field."""
        return self.entity(entity).fields.get(field_name, FieldRule())

    @property
    def class_sources(self) -> Mapping[str, str]:
        """The source files shared by Classes and Enrollments, keyed by role."""
        return {**self.entity(CLASSES).sources, **self.entity(ENROLLMENTS).sources}

    @property
    def file_roles(self) -> Mapping[str, str]:
        """A mapping from each file referenced by the profile to its role."""
        source_maps = [
            self.year_sources,
            *(mapping.sources for mapping in self.entities.values()),
        ]
        return {file: role for sources in source_maps for role, file in sources.items()}

    def has_rules_of(self, other: "Profile") -> bool:
        """Return whether both profiles produce the same output from the same records, ignoring file names."""

        def get_comparison_key(profile: Profile) -> tuple:
            fields = {
                name: list(entity.fields.items())
                for name, entity in profile.entities.items()
                if entity.sources
            }
            roles = [list(profile.entity(name).sources) for name in PEOPLE_ROLES], set(
                profile.class_sources
            )
            return (
                fields,
                roles,
                profile.homeroom_grades,
                profile.grade_codes,
                profile.user_transforms,
            )

        return get_comparison_key(self) == get_comparison_key(other)

    @property
    def named_headers(self) -> set[str]:
        """All source headers referenced by field rules."""
        rules = [
            rule
            for mapping in self.entities.values()
            for rule in mapping.fields.values()
        ]
        rule_headers = (
            [
                rule.column,
                *rule.parts.values(),
                *extract_placeholders(rule.template or ""),
            ]
            for rule in rules
        )
        return {
            header
            for headers in rule_headers
            for header in headers
            if header is not None
        }

    @property
    def student_key(self) -> str:
        """The header of the student ID column in the schedule."""
        return (
            self.rule(ENROLLMENTS, "User ID").parts.get("student_id_col")
            or "student number"
        )

    @property
    def teacher_key(self) -> str:
        """The header of the teacher ID column in all sources."""
        return (
            self.rule(ENROLLMENTS, "User ID").parts.get("staff_id_col") or "teacher id"
        )

    @property
    def section_key(self) -> str:
        """The header of the schedule column that class IDs are derived from."""
        configured_header = (
            self.rule(CLASSES, "Class ID").column
            or self.rule(ENROLLMENTS, "Class ID").column
        )
        return configured_header or "master timetable id"

    def student_header(self, field_name: str) -> str:
        """Return the demographics header mapped to the Students field ``User ID``, ``Grade`` or ``Homeroom``."""
        default_headers = {
            "User ID": "student number",
            "Grade": "grade",
            "Homeroom": "homeroom",
        }
        return self.rule(STUDENTS, field_name).column or default_headers[field_name]

    def required_headers(self, file: str) -> list[tuple[str, ...]]:
        """Return the headers required in ``file`` to derive classes, each as a ``(header, *alternatives)`` tuple."""
        headers_by_role = {
            SCHEDULE: [
                ("school number",),
                ("grade",),
                (self.section_key,),
                (self.teacher_key,),
                ("course code", "district course code"),
                (self.student_key,),
            ],
            DEMOGRAPHICS: [
                (self.student_header("User ID"),),
                (self.student_header("Grade"),),
                ("school number",),
                (self.student_header("Homeroom"),),
                ("teacher name",),
            ],
            STAFF_INFO: [(self.teacher_key,), ("last name",)],
            COURSES: [("school number",), ("course code",), ("title",)],
            CLASS_INFO: [("course code",)],
        }
        roles = [role for role, name in self.class_sources.items() if name == file]
        return [headers for role in roles for headers in headers_by_role.get(role, [])]
