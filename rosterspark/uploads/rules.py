"""Compile the available upload profiles into column expressions over the records of all uploads."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from rosterspark.operators.columns import Columns, switch
from rosterspark.plans.roster import headers_read
from rosterspark.profiles import Profile, built_in_profiles
from rosterspark.sources.extracts import Extract


class UploadRules:
    """Rules derived from a set of profiles, computed once and reused for every batch of uploads."""

    def __init__(self, profiles: Sequence[Profile] | None = None) -> None:
        self.profiles = profiles or built_in_profiles()
        self.headers = set().union(*map(headers_read, self.profiles))
        # After file matching, profiles with identical rules are deduplicated: each maps to the first equivalent one.
        self.stand_ins = {
            p.name: next(filter(p.has_rules_of, self.profiles)).name
            for p in self.profiles
        }
        self.distinct = [p for p in self.profiles if p.name in self.stand_ins.values()]
        self._columns: dict[Callable[[Extract, Profile], Columns], Columns] = {}

    def columns(
        self, records: Extract, build_columns: Callable[[Extract, Profile], Columns]
    ) -> Columns:
        """Return cached columns that dispatch on ``profile``, valid for any ``records`` that have all the headers."""
        if build_columns not in self._columns:
            cases = {
                profile.name: build_columns(records, profile)
                for profile in self.distinct
            }
            self._columns[build_columns] = switch("profile", cases)
        return self._columns[build_columns]

    def by_header(self, entity: str) -> list[list[Profile]]:
        """Return the profiles that export ``entity``, grouped by output header."""
        groups = defaultdict(list)
        for profile in self.distinct:
            if profile.entity(entity).sources:
                groups[tuple(profile.entity(entity).fields)].append(profile)
        return list(groups.values())
