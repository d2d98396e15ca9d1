"""Load profiles from YAML."""

import logging
from collections.abc import Mapping, Sequence
from functools import cache
from importlib import resources
from pathlib import Path
from typing import Any

import yaml

from rosterspark.functions.grades import GRADE_CODES
from rosterspark.profiles.model import (
    CLASSES,
    ENROLLMENTS,
    PEOPLE_ROLES,
    EntityMapping,
    FieldRule,
    Profile,
    ProfileError,
)
from rosterspark.sources.tables import (
    COURSES,
    DEMOGRAPHICS,
    SCHEDULE,
    STAFF_INFO,
    STAFF_ROSTER,
)

log = logging.getLogger(__name__)

BUILT_IN_PROFILES = ("standard", "alternate", "custom")

# Roles assigned by position when source files are given as a plain list.
_POSITIONAL_ROLES = (SCHEDULE, COURSES, STAFF_INFO, DEMOGRAPHICS)

# Valid field rule keys: rule keys define how the field is populated, and part keys name its component columns.
_RULE_KEYS = (
    "column",
    "transform",
    "value",
    "format",
    "use_academic_year",
    "append_year_to_id",
)
_PART_KEYS = (
    "primary_teacher_flag",
    "teacher_last_name",
    "course_title",
    "section_letter",
    "student_id_col",
    "staff_id_col",
)


def load_profile(name_or_path: str | Path) -> Profile:
    """Load a built-in profile by case-insensitive name, or a profile from a ``.yaml`` file."""
    path = Path(name_or_path)
    if path.suffix.lower() not in (".yaml", ".yml"):
        name = str(name_or_path).lower()
        return parse_profile(name, _load_built_in_document(name))
    if not path.is_file():
        raise ProfileError(f"There is no profile file {path}")
    return parse_profile(
        path.stem.lower(), yaml.safe_load(path.read_text(encoding="utf-8"))
    )


def load_example(name: str) -> Profile:
    """Load a profile from the ``examples`` folder. Each example demonstrates one feature."""
    return parse_profile(name, _load_packaged_document(f"examples/{name}.yaml"))


def built_in_profiles(example: str | None = None) -> list[Profile]:
    """Return the built-in profiles, optionally applying the overrides from ``example`` to each."""
    overrides = _load_packaged_document(f"examples/{example}.yaml") if example else {}
    return [
        parse_profile(name, {**overrides, "extends": name})
        for name in BUILT_IN_PROFILES
    ]


def parse_profile(name: str, document: Mapping[str, Any]) -> Profile:
    """Parse a YAML document into a profile. ``extends`` names a built-in profile to inherit from."""
    if not isinstance(document, Mapping):
        raise ProfileError(f"Profile {name!r} is not a YAML mapping")
    document = _resolve_inheritance(document)
    settings = document.get("global_config") or {}
    custom_codes = {
        str(text).strip().upper(): str(code)
        for text, code in settings.get("grade_codes", {}).items()
    }
    profile = Profile(
        name=name,
        entities={
            entity: _parse_entity(entity, spec)
            for entity, spec in (document.get("mappings") or {}).items()
        },
        year_sources=_parse_sources(
            settings.get("school_year_sources"), _POSITIONAL_ROLES
        ),
        homeroom_grades=tuple(
            str(grade) for grade in settings.get("homeroom_grades") or ()
        ),
        grade_codes={**GRADE_CODES, **custom_codes},
    )
    _check_class_sources(profile)
    if unknown := [
        grade
        for grade in profile.homeroom_grades
        if grade not in profile.grade_codes.values()
    ]:
        log.warning(
            "Profile %r: no student can be in the homeroom grades %s, which are not codes",
            name,
            unknown,
        )
    return profile


def _load_built_in_document(name: str) -> Mapping[str, Any]:
    if name not in BUILT_IN_PROFILES:
        raise ProfileError(
            f"Unknown profile {name!r}: use one of {', '.join(BUILT_IN_PROFILES)}, or a .yaml file"
        )
    return _load_packaged_document(f"{name}.yaml")


@cache
def _load_packaged_document(file: str) -> Mapping[str, Any]:
    return yaml.safe_load(
        resources.files(__package__).joinpath(file).read_text(encoding="utf-8")
    )


def _resolve_inheritance(document: Mapping[str, Any]) -> Mapping[str, Any]:
    """Merge the document over the one it extends. Individual settings and field rules are replaced, not merged."""
    if "extends" not in document:
        return document
    base = _resolve_inheritance(
        _load_built_in_document(str(document["extends"]).lower())
    )
    return {
        "global_config": _deep_merge(
            base["global_config"], document.get("global_config") or {}, depth=1
        ),
        "mappings": _deep_merge(
            base["mappings"], document.get("mappings") or {}, depth=3
        ),
    }


def _deep_merge(base: Any, overrides: Any, depth: int) -> Any:
    if depth == 0 or not (isinstance(base, Mapping) and isinstance(overrides, Mapping)):
        return overrides
    return {
        **base,
        **{
            key: _deep_merge(base.get(key), value, depth - 1)
            for key, value in overrides.items()
        },
    }


def _parse_entity(entity: str, spec: Mapping[str, Any] | None) -> EntityMapping:
    spec = spec or {}
    roles = (
        (PEOPLE_ROLES[entity], STAFF_ROSTER)
        if entity in PEOPLE_ROLES
        else _POSITIONAL_ROLES
    )
    fields = {
        str(name): _parse_rule(f"{entity}.{name}", rule)
        for name, rule in (spec.get("field_map") or {}).items()
    }
    return EntityMapping(_parse_sources(spec.get("source_files"), roles), fields)


def _parse_sources(spec: Any, positional_roles: Sequence[str]) -> dict[str, str]:
    """Parse a role-to-file map, a list of role/file pairs or a plain list of files into a dict keyed by role."""
    match spec:
        case None:
            return {}
        case {**files}:
            return files
        case [*files] if all(isinstance(file, str) for file in files):
            return dict(zip(positional_roles, files, strict=False))
        case [*pairs] if all(
            isinstance(pair, Mapping) and {"role", "file"} <= pair.keys()
            for pair in pairs
        ):
            return {pair["role"]: pair["file"] for pair in pairs}
    raise ProfileError(f"Cannot read {spec!r} as a list of source files")


def _parse_rule(field_name: str, spec: Any) -> FieldRule:
    if not isinstance(spec, Mapping):
        return FieldRule(column=_normalize_header(spec) or None)
    if unknown_keys := [key for key in spec if key not in _RULE_KEYS + _PART_KEYS]:
        log.warning(
            "%s: ignoring the unknown keys %s; keys are written with underscores",
            field_name,
            unknown_keys,
        )
    return FieldRule(
        column=_normalize_header(spec.get("column")) or None,
        transform=spec.get("transform") or None,
        constant=_to_text(spec["value"]) if "value" in spec else None,
        template=_to_text(spec.get("format")).lower() or None,
        academic_year=bool(spec.get("use_academic_year")),
        append_year=bool(spec.get("append_year_to_id")),
        parts={key: _normalize_header(spec[key]) for key in _PART_KEYS if key in spec},
    )


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _normalize_header(value: Any) -> str:
    return _to_text(value).strip().lower()


def _check_class_sources(profile: Profile) -> None:
    """Validate that Classes and Enrollments use the same source files, since enrollments reference classes."""
    for role, file in profile.entity(CLASSES).sources.items():
        if profile.entity(ENROLLMENTS).sources.get(role, file) != file:
            raise ProfileError(
                f"Profile {profile.name!r} gives Classes and Enrollments different {role} files"
            )
