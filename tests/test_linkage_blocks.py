"""Test that signatures stay partitioned by linkage block unless the block is oversized. All data is synthetic."""

from rosterspark.matching import linkage
from rosterspark.scratch import Scratch
from tests.support import assert_same_rows
from tests.test_hot_keys import make_roster


def test_stores_only_shared_signatures_and_oversized_blocks_yield_same_pairs(
    spark, monkeypatch
):
    scratch_tables, write_table = {}, Scratch.table

    def record_table(scratch, name, df):
        scratch_tables[name] = write_table(scratch, name, df)
        return scratch_tables[name]

    monkeypatch.setattr(Scratch, "table", record_table)
    first_name_expr = "coalesce(get(array('Marian', 'Marien', 'Marian'), int(id)), left(md5('f' || id), 9)) AS legal_first_name"
    surname_expr = "coalesce(get(array('Okafor', 'Okafur'), int(id)), left(md5('l' || id), 9)) AS legal_surname"
    shared_exprs = ("'2012-03-14' AS date_of_birth", "'1' AS school_number")
    roster = make_roster(
        spark,
        student_demographic=(
            200,
            "string(id) AS student_number",
            first_name_expr,
            surname_expr,
            *shared_exprs,
        ),
    )

    linkage.link_students(roster)
    assert scratch_tables["keys"].count() == 2
    assert_same_rows(scratch_tables["candidates"], [("0", "1")])

    monkeypatch.setattr(linkage, "CROWDED_BLOCK", 100)
    linkage.link_students(roster)
    assert scratch_tables["crowded"].count() == 1
    assert_same_rows(scratch_tables["candidates"], [("0", "1")])
