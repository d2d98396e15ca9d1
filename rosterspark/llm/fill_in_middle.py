"""Fill-in-the-middle (FIM) training data (Bavarian et al., 2022): split a text in three and move the middle to the end.

The split points and format are derived from a hash of the seed and document ID, so results are deterministic
regardless of partitioning or task retries. Each text is transformed within its partition, without a shuffle.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    split_part,
    substr,
    substring,
    when,
)

from rosterspark.llm.batches import to_binary_array, flatten_bytes, slices
from rosterspark.llm.fenwick import CODE_POINTS, UNITS, UnitIndex
from rosterspark.llm.tables import select_texts

FORM_PLAIN = "plain"
FORM_PSM = "psm"
FORM_SPM = "spm"

_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


def _code_point_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.roll(is_space, 1) & ~is_space


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


# Words include trailing ASCII whitespace, and lines include their LF. The first byte of a text always starts a unit.
UNIT_STARTS: Mapping[str, Callable[[np.ndarray], np.ndarray]] = {
    "code_point": _code_point_starts,
    "word": _word_starts,
    "line": _line_starts,
}


@dataclass(frozen=True)
class FillInMiddle:
    """FIM settings. ``percent`` of texts are split at ``unit`` boundaries; ``spm_percent`` of those use SPM order.

    ``markers`` are the sentinel tokens for the prefix, suffix and middle. They must not overlap or contain each
    other, or a spurious marker could appear at the boundary between a segment and a marker.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_STARTS:
            raise ValueError(f"The unit must be one of {', '.join(UNIT_STARTS)}")
        suffixes = [
            marker[i:] for marker in self.markers for i in range(1, len(marker))
        ]
        has_overlap = any(
            marker.startswith(suffix)
            for marker, suffix in product(self.markers, suffixes)
        )
        if has_overlap or any(
            marker in other for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError("The markers must not overlap or contain each other")


def fill_in_middle(
    documents: DataFrame, config: FillInMiddle = FillInMiddle()
) -> DataFrame:
    """Apply FIM to each row, returning ``doc_id``, the unit count ``n`` and ``form, prefix_chars, middle_chars, text``.

    ``psm`` orders the segments as prefix, suffix, middle, and ``spm`` as suffix, prefix, middle. Each segment follows
    its marker and may be empty. Texts that are empty, null (converted to empty) or contain a marker stay ``plain``
    and have null lengths. Long texts are not chunked before splitting. Rows with the same ID, including null, get
    the same random draws. Other columns are ignored, and empty input produces empty output.
    """

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _transform_batch(batch, config)

    digest = sha2(concat_ws("", lit(f"{config.seed}:"), "doc_id"), 256)
    draws = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_plain = (col("text") == "") | (draws[2] % 100 >= config.percent)
    for marker in config.markers:
        is_plain |= col("text").contains(marker)
    form = (
        when(is_plain, FORM_PLAIN)
        .when(draws[3] % 100 < config.spm_percent, FORM_SPM)
        .otherwise(FORM_PSM)
    )
    with_draws = select_texts(documents).withColumns(
        {"form": form, "draws": array(*draws[:2])}
    )
    return with_draws.mapInArrow(transform_batches, _SCHEMA)


def restore_original_text(
    text: Column, form: Column, config: FillInMiddle = FillInMiddle()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` columns returned by :func:`fill_in_middle`."""
    prefix_marker, suffix_marker, middle_marker = config.markers

    def split_context(first_marker: str, second_marker: str) -> list[Column]:
        context = split_part(
            substr(text, lit(len(first_marker) + 1)), lit(middle_marker), lit(1)
        )
        return [split_part(context, lit(second_marker), lit(i)) for i in (1, 2)]

    middle = split_part(text, lit(middle_marker), lit(2))
    psm_prefix, psm_suffix = split_context(prefix_marker, suffix_marker)
    spm_suffix, spm_prefix = split_context(suffix_marker, prefix_marker)
    return (
        when(form == FORM_PSM, concat(psm_prefix, middle, psm_suffix))
        .when(form == FORM_SPM, concat(spm_prefix, middle, spm_suffix))
        .otherwise(text)
    )


def _transform_batch(batch: pa.RecordBatch, config: FillInMiddle) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    unit_starts = UNIT_STARTS[config.unit](data)
    unit_starts[offsets[offsets < len(data)]] = True
    index = UnitIndex(unit_starts, _code_point_starts(data))

    starts = index.counts_before(offsets)
    unit_counts = np.diff(starts[:, UNITS])
    splits = np.sort(
        batch["draws"].flatten().to_numpy().reshape(-1, 2) % (unit_counts[:, None] + 1),
        axis=1,
    )
    byte_splits, char_splits = (
        pos.reshape(-1, 2)
        for pos in index.locate((starts[:-1, [UNITS]] + splits).ravel())
    )

    is_plain = pc.equal(batch["form"], FORM_PLAIN)
    null_mask = is_plain.to_numpy(zero_copy_only=False)
    bounds = np.append(np.column_stack([offsets[:-1], byte_splits]), len(data))
    fim_texts = _join_with_sentinels(
        to_binary_array(data, bounds), pc.equal(batch["form"], FORM_SPM), config.markers
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n": unit_counts,
            "form": batch["form"],
            "prefix_chars": pa.array(
                char_splits[:, 0] - starts[:-1, CODE_POINTS], mask=null_mask
            ),
            "middle_chars": pa.array(
                char_splits[:, 1] - char_splits[:, 0], mask=null_mask
            ),
            "text": pc.if_else(is_plain, batch["text"], fim_texts.view(pa.string())),
        }
    )


def _join_with_sentinels(
    segments: pa.Array, is_spm: pa.Array, markers: tuple[str, str, str]
) -> pa.Array:
    """Join each text's ``segments`` (prefix, middle, suffix) with the markers, ordering them in a single ``take``."""
    parts = pa.concat_arrays(
        [pa.array([marker.encode() for marker in markers]), segments]
    )
    prefix_indices = np.arange(len(markers), len(parts), 3)
    psm_order = np.column_stack(
        np.broadcast_arrays(
            0, prefix_indices, 1, prefix_indices + 2, 2, prefix_indices + 1
        )
    )
    order = np.where(
        is_spm.to_numpy(zero_copy_only=False)[:, None],
        psm_order[:, [2, 3, 0, 1, 4, 5]],
        psm_order,
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.arange(0, order.size + 1, 6), parts.take(order.ravel())
        ),
        b"",
    )
