"""Mapping profiles: which files a district sends and how their columns map to roster fields."""

from rosterspark.profiles.loading import (
    built_in_profiles,
    load_example,
    load_profile,
    parse_profile,
)
from rosterspark.profiles.model import (
    CLASSES,
    ENROLLMENTS,
    ENTITIES,
    FAMILY,
    STAFF,
    STUDENTS,
    EntityMapping,
    FieldRule,
    Profile,
    ProfileError,
)

__all__ = [
    "CLASSES",
    "ENROLLMENTS",
    "ENTITIES",
    "FAMILY",
    "STAFF",
    "STUDENTS",
    "EntityMapping",
    "FieldRule",
    "Profile",
    "ProfileError",
    "built_in_profiles",
    "load_example",
    "load_profile",
    "parse_profile",
]
