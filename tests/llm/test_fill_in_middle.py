import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterspark.llm.fenwick import FenwickTree, UnitIndex
from rosterspark.llm.fill_in_middle import (
    FillInMiddle,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_documents
from tests.support import assert_same_rows, get_physical_plan

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\A\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_fill_in_middle(doc_id, text, method):
    digest = hashlib.sha256(
        f"{method.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[method.unit], text)
    if (
        not text
        or any(marker in text for marker in method.markers)
        or hashes[2] % 100 >= method.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, suffix, middle = segments = [
        "".join(segment) for segment in (units[:start], units[end:], units[start:end])
    ]
    marked_prefix, marked_suffix, marked_middle = map(
        str.__add__, method.markers, segments
    )
    form, context = (
        ("spm", marked_suffix + marked_prefix)
        if hashes[3] % 100 < method.spm_percent
        else ("psm", marked_prefix + marked_suffix)
    )
    return doc_id, len(units), form, len(prefix), len(middle), context + marked_middle


@pytest.mark.parametrize("blocks", [1, 2, 7, 8, 9, 100])
def test_fenwick_tree_matches_prefix_sums_including_empty_blocks(blocks):
    counts = np.random.default_rng(blocks).integers(0, 3, (blocks, 2))
    tree = FenwickTree(counts)
    prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
    assert (tree.before(np.arange(blocks + 1)) == prefix_sums).all()
    indices, offsets = tree.descend(1, np.arange(prefix_sums[-1, 1]))
    assert (indices == np.repeat(np.arange(blocks), counts[:, 1])).all() and (
        offsets == prefix_sums[indices]
    ).all()


@pytest.mark.parametrize("block_bytes", [1, 3, 128])
def test_locates_units_when_code_points_span_blocks(block_bytes):
    text = "é👩 中文 a  𝄞𝄞𝄞𝄞 " * 20
    data = np.frombuffer(text.encode(), np.uint8)
    positions = [*(match.start() for match in re.finditer(" ", text)), len(text)]
    byte_offsets, char_offsets = UnitIndex(
        data == ord(" "), data & 0xC0 != 0x80, block_bytes
    ).locate(np.arange(len(positions)))
    assert char_offsets.tolist() == positions and byte_offsets.tolist() == [
        len(text[:i].encode()) for i in positions
    ]


@pytest.mark.parametrize(
    "method",
    [
        FillInMiddle(),
        FillInMiddle("word", 100, 50, seed=7),
        FillInMiddle("line", markers=("«pre»", "[*suf]", "§")),
    ],
)
def test_edge_case_documents_match_reference_and_round_trip(spark, method):
    texts = [*EDGE_CASE_TEXTS, "has <M> inside", "<<P<S<M", "P>S>M>>", "👩"]
    records = [*edge_case_documents(), *enumerate(texts * 20, start=1000)]
    result = fill_in_middle(documents(spark, records), method)
    expected = [
        (*reference_fill_in_middle(doc_id, text or "", method), text or "")
        for doc_id, text in records
    ]
    assert_same_rows(
        result.withColumn(
            "restored", restore_original_text(col("text"), col("form"), method)
        ),
        expected,
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_handles_empty_input_and_null_texts_without_shuffle(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    result = fill_in_middle(
        spark.range(2).selectExpr("int(id) AS doc_id", "string(NULL) AS text")
    )
    assert_same_rows(
        result, [(doc_id, 0, "plain", None, None, "") for doc_id in range(2)]
    )
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "settings",
    [{"unit": "page"}, {"markers": ("a", "a", "b")}, {"markers": ("|a|", "b", "c")}],
)
def test_rejects_unknown_units_and_ambiguous_markers(settings):
    with pytest.raises(ValueError):
        FillInMiddle(**settings)
