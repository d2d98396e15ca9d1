"""One identity per child, across the student numbers they were registered under.

Registrations that agree in some way become candidate pairs, a model learned from those pairs says which are
one child, and the links are followed to their end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    day,
    explode,
    inline,
    lit,
    month,
    nullif,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from rosterspark.functions.grades import UNGRADED
from rosterspark.functions.spelling import edit_signatures
from rosterspark.functions.text import clean
from rosterspark.matching import pair_model
from rosterspark.matching.duplicates import SPELLING_COLUMNS, registrations
from rosterspark.matching.groups import ADULT_KEYS, get_student_adults
from rosterspark.operators.columns import project
from rosterspark.operators.components import connected_components, build_star_edges
from rosterspark.operators.first_rows import union_by_name
from rosterspark.operators.joins import lookup, salted_join
from rosterspark.operators.sizing import estimate_task_count
from rosterspark.plans.roster import Roster
from rosterspark.scratch import Scratch

MIN_MATCH_PROBABILITY = 0.9

# Blocks with more members than this generate too many signatures for a single task.
CROWDED_BLOCK = 10_000
# Estimated signatures per registration, used to size tasks.
_SIGNATURES_PER_RECORD = 20

_LINKAGE_COLUMNS = (*SPELLING_COLUMNS, "school", "old_school", "grade", "adults")

# Each rule is (what to fuzzy match, the exact-match expressions that form the blocking key).
_STUDENT_BLOCKING_RULES = (
    ("first name", ("birth_date", "last_name")),
    ("last name", ("birth_date", "first_name")),
    ("both names", ("birth_date", "school")),
    ("both names", ("birth_date", "old_school")),
    ("birth date", ("first_name", "last_name")),
    (
        "nothing",
        (
            "birth_date",
            "least(first_name || ' ' || last_name, last_name || ' ' || first_name)",
        ),
    ),
)
_FAMILY_BLOCKING_RULES = (
    ("nothing", ("adult", "first_name", "birth_date")),
    ("nothing", ("adult", "last_name", "birth_date")),
    ("last name", ("adult", "first_name")),
)
_FUZZY_COLUMNS = {
    "first name": ("first_name",),
    "last name": ("last_name",),
    "both names": ("first_name", "last_name"),
    "birth date": ("birth_date",),
    "nothing": (),
}


def link_students(
    roster: Roster, min_probability: float = MIN_MATCH_PROBABILITY
) -> DataFrame:
    """``student_number, child_id, number_count, match_probability`` for every non-blank student number.

    ``child_id`` is the lowest of the child's ``number_count`` numbers. ``match_probability`` is that of the
    number's best link, and null for a child with one number.
    """
    scratch = roster.scratch
    adults = (
        get_student_adults(roster)
        .dropna()
        .select("student_number", xxhash64(*ADULT_KEYS).alias("adult"))
    )
    adults = scratch.table("adults", adults.distinct())
    students = scratch.table("registrations", _build_linkage_features(roster, adults))
    duplicate_edges = scratch.table(
        "repeats", build_star_edges(students, "student_number", ["description"])
    )
    deduped = students.join(
        duplicate_edges.selectExpr("high AS student_number"), "student_number", "anti"
    )
    num_tasks = estimate_task_count(
        scratch.spark, students.count() * _SIGNATURES_PER_RECORD
    )
    candidates = scratch.table(
        "candidates",
        _candidates(deduped, adults, num_tasks, scratch).union(duplicate_edges),
    )
    pairs = pair_model.with_match_probability(
        scratch.table("pairs", _compare_pairs(candidates, students, adults))
    )

    # Require both first names, since twins cannot be distinguished without them.
    links = pairs.filter(
        (col("match_probability") >= min_probability)
        & (col("first_name") != pair_model.UNKNOWN)
    )
    endpoints = links.select(
        explode(array("low", "high")).alias("low"), "match_probability"
    )
    # Exact duplicates were compared via their lowest student number, so they inherit its best match probability.
    best_scores = endpoints.groupBy("low").agg(
        F.max("match_probability").alias("match_probability")
    )
    duplicate_links = lookup(duplicate_edges, best_scores, ["low"], "inner")
    links = scratch.table(
        "links", links.select(duplicate_links.columns).union(duplicate_links)
    )
    components = connected_components(students.select("student_number"), links, scratch)
    siblings = pairs.filter(pair_model.rule_based_label() == pair_model.SIBLINGS)
    return _assign_child_ids(
        scratch.table(
            "children", _split_sibling_clusters(components, siblings, students)
        ),
        links,
    )


def _build_linkage_features(roster: Roster, adults: DataFrame) -> DataFrame:
    """Build linkage features. ``name_uses`` counts distinct birth dates per first name; a typo rarely exceeds one."""
    derived_columns = {
        "school": clean("school_code"),
        "old_school": clean("prereg_school_code"),
        "grade": nullif("grade", lit(UNGRADED)),
    }
    students = registrations(roster, "school_code", "prereg_school_code", "grade")
    adult_hashes = adults.groupBy("student_number").agg(
        bit_xor("adult").alias("adults")
    )
    name_counts = students.groupBy("first_name").agg(
        count_distinct("birth_date").alias("name_uses")
    )
    features = project(
        students, ["student_number", *SPELLING_COLUMNS], derived_columns
    ).join(adult_hashes, "student_number", "left")
    return lookup(features, name_counts, ["first_name"]).withColumn(
        "description", struct(*_LINKAGE_COLUMNS)
    )


def _candidates(
    students: DataFrame, adults: DataFrame, num_tasks: int, scratch: Scratch
) -> DataFrame:
    """Return all ``low, high`` pairs of registrations that satisfy at least one blocking rule.

    Blocks are subdivided by signature into join keys that require near-identical names or a shared adult, and all
    registrations with the same key are paired. Each has dozens of signatures, few of them shared, so signatures are
    processed within the block's partition. Only those of oversized blocks are materialized and shuffled.
    """
    with_adults = lookup(adults, students, ["student_number"], "inner")
    members = union_by_name(
        df.select("student_number", inline(array(*map(_block, rules))))
        for df, rules in (
            (students, _STUDENT_BLOCKING_RULES),
            (with_adults, _FAMILY_BLOCKING_RULES),
        )
    )
    members = members.filter("block IS NOT NULL")
    oversized_blocks = scratch.table(
        "crowded", members.groupBy("block").count().filter(col("count") > CROWDED_BLOCK)
    )
    regular_members, skewed_members = (
        lookup(members, oversized_blocks, ["block"], how) for how in ("anti", "semi")
    )
    signatures = skewed_members.withColumn("signature", explode(_primary_signatures()))
    signatures = signatures.withColumn("second", explode(_secondary_signatures()))
    keys = signatures.select(
        "student_number", xxhash64("block", "signature", "second").alias("key")
    )
    keys = scratch.table(
        "keys",
        keys.union(_find_shared_keys(regular_members.repartition(num_tasks, "block"))),
    )
    pairs = salted_join(
        keys.toDF("low", "key"), keys.toDF("high", "key"), ["key"], "low"
    )
    return pairs.filter("low < high").select("low", "high").distinct()


def _find_shared_keys(members: DataFrame) -> DataFrame:
    """Return ``student_number, key``, with one join key per distinct set of members that share a signature.

    ``members`` is already partitioned by block, so no further shuffle is needed until the sets are deduplicated.
    """

    def drop_singletons(df: DataFrame, *keys: str) -> DataFrame:
        return df.withColumn(
            "sharers", count("*").over(Window.partitionBy(*keys))
        ).filter("sharers > 1")

    exploded = drop_singletons(members, "block").withColumn(
        "signature", explode(_primary_signatures())
    )
    exploded = drop_singletons(exploded, "block", "signature").withColumn(
        "second", explode(_secondary_signatures())
    )
    numbers = sort_array(collect_set("student_number")).alias("numbers")
    sets = (
        exploded.groupBy("block", "signature", "second")
        .agg(numbers)
        .filter("size(numbers) > 1")
        .select("numbers")
    )
    keyed_sets = sets.distinct().withColumn("key", xxhash64("numbers"))
    return keyed_sets.select(explode("numbers").alias("student_number"), "key")


def _block(agreement: tuple[str, tuple[str, ...]]) -> Column:
    """Build a rule's struct: ``block`` key, fuzzy match type (``slipping``) and spelling columns, null unless fuzzy."""
    fuzzy_type, key_exprs = agreement
    has_all_keys = F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs))
    block_key = when(has_all_keys, xxhash64(lit(fuzzy_type), *map(F.expr, key_exprs)))
    columns = (
        when(lit(name in _FUZZY_COLUMNS[fuzzy_type]), col(name)).alias(name)
        for name in SPELLING_COLUMNS
    )
    return struct(block_key.alias("block"), lit(fuzzy_type).alias("slipping"), *columns)


def _primary_signatures() -> Column:
    """Return signature hashes for the field selected by ``slipping``. Similar values share at least one."""
    first_name, last_name, dob = map(col, ("first_name", "last_name", "birth_date"))
    day_month_hash = xxhash64(year(dob), sort_array(array(month(dob), day(dob))))
    adjacent_day_hashes = (xxhash64(unix_date(dob) + offset) for offset in (0, 1))
    by_type = {
        "first name": edit_signatures(first_name, 2),
        "last name": edit_signatures(last_name, 2),
        "both names": edit_signatures(first_name, 1),
        "birth date": concat(
            edit_signatures(dob.cast("string"), 1),
            array(day_month_hash, *adjacent_day_hashes),
        ),
        "nothing": array(lit(0).cast("bigint")),
    }
    return coalesce(
        *(
            when(col("slipping") == fuzzy_type, hashes)
            for fuzzy_type, hashes in by_type.items()
        )
    )


def _secondary_signatures() -> Column:
    """Return last-name signatures that "both names" rules must match in addition to :func:`_primary_signatures`."""
    last_name_signatures = edit_signatures(col("last_name"), 1)
    return when(col("slipping") == "both names", last_name_signatures).otherwise(
        array(lit(0).cast("bigint"))
    )


def _compare_pairs(
    pairs: DataFrame, students: DataFrame, adults: DataFrame
) -> DataFrame:
    pair_adults = salted_join(adults.toDF("high", "adult"), pairs, ["high"], "adult")
    shared_adult_pairs = (
        lookup(pair_adults, adults.toDF("low", "adult"), ["low", "adult"], "semi")
        .select("low", "high")
        .distinct()
    )
    pairs = pairs.join(
        shared_adult_pairs.withColumn("share_adult", lit(True)), ["low", "high"], "left"
    )
    for key, side in (("low", "one"), ("high", "other")):
        pairs = lookup(
            pairs,
            students.select(col("student_number").alias(key), struct("*").alias(side)),
            [key],
        )
    return project(
        pairs,
        ["low", "high"],
        pair_model.compare_records(col("one"), col("other"), col("share_adult")),
    )


def _split_sibling_clusters(
    components: DataFrame, siblings: DataFrame, students: DataFrame
) -> DataFrame:
    """Return ``student_number, child``, splitting any component that transitively links two siblings.

    These components are split by first name and birth date.
    """
    for key in ("low", "high"):
        siblings = lookup(
            siblings,
            components.selectExpr(f"node AS {key}", f"component AS {key}_component"),
            [key],
        )
    to_split = siblings.filter("low_component = high_component").selectExpr(
        "low_component AS component", "true AS split"
    )
    clustered = students.join(
        components.withColumnRenamed("node", "student_number"), "student_number"
    )
    return lookup(clustered, to_split.distinct(), ["component"]).selectExpr(
        "student_number",
        "struct(component, if(split, struct(first_name, birth_date), NULL) AS part) AS child",
    )


def _assign_child_ids(children: DataFrame, links: DataFrame) -> DataFrame:
    child_ids = children.groupBy("child").agg(
        F.expr("min(student_number) AS child_id"), F.expr("count(*) AS number_count")
    )
    endpoints = links.select(
        explode(array("low", "high")).alias("student_number"), "match_probability"
    )
    best_scores = endpoints.groupBy("student_number").agg(
        F.max("match_probability").alias("best")
    )
    return lookup(
        children.join(best_scores, "student_number", "left"), child_ids, ["child"]
    ).selectExpr(
        "student_number",
        "child_id",
        "number_count",
        "if(number_count > 1, best, NULL) AS match_probability",
    )
