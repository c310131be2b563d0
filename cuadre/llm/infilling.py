"""Fill-in-the-middle (FIM): move a random span of each text to its end (Bavarian et al. 2022).

All random choices are derived from a hash of the seed and the document ID, so task retries are
deterministic. Python only counts units and finds the two split points, using cached chunks (see
`chunks`). Spark slices and reorders the text, and no shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import permutations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from cuadre.llm.batches import MEGABYTE, sizes_to_offsets, rebatch_by_size, slice_texts
from cuadre.llm.chunks import CODE_POINTS, ChunkedTexts, ChunkCache, TextUnit
from cuadre.llm.pieces import (
    BATCH_BYTES,
    build_token_ids_array,
    token_ids_type,
    cache_per_worker,
)
from cuadre.llm.token_records import build_library_encoder

PLAIN = "plain"
_PARTS = ("prefix", "middle", "suffix")
# Output order of the parts for each FIM form.
_PART_ORDER_BY_FORM = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_SPLIT_FIELDS = ("n_units", "first_unit", "second_unit", "first_byte", "second_byte")
_NO_MARKER = -1


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: sampling rates, the unit to split on, and the marker that precedes each part.

    `percent` of the texts are transformed, and `suffix_first_percent` of those start with the
    suffix. Markers must not overlap themselves or each other, so the output parses unambiguously.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    unit: TextUnit = CODE_POINTS
    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        markers = self.markers.values()
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(markers, 2)
        )
        has_partial_overlap = any(
            right.startswith(left[start:])
            for left, right in product(markers, repeat=2)
            for start in range(1, len(left))
        )
        if has_nested_marker or has_partial_overlap:
            raise ValueError(f"the markers {list(markers)} overlap")

    @property
    def markers(self) -> dict[str, str]:
        """Mapping from part name to marker string."""
        return {part: getattr(self, part) for part in _PARTS}


def with_infilling(
    docs: DataFrame, config: InfillingConfig = InfillingConfig(), name: str = "infilled"
) -> DataFrame:
    """Add or replace a struct column `(n_units, form, prefix_units, middle_units, output)`.

    Two split points are sampled from the unit boundaries of the full `text`, including both ends,
    to split it into prefix, middle and suffix. `output` contains each part preceded by its marker,
    in the order given by `form`: "psm" or "spm". If the text is not sampled, is empty or contains
    a marker, the form is "plain", the output is the text itself and the part sizes are null.

    Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Rows with the
    same `doc_id` get the same random values, and a null ID is hashed as an empty string. Other
    columns, duplicate rows and empty DataFrames pass through.
    """
    random_values = col("draws")
    splits = col("cuts")
    form = col("form")
    text = col("text")
    has_marker = greatest(
        *(text.contains(marker) for marker in config.markers.values())
    )
    chosen_form = (
        when(
            (random_values[2] % 100 >= config.percent)
            | (splits.n_units == 0)
            | has_marker,
            PLAIN,
        )
        .when(random_values[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    result = struct(
        splits.n_units.alias("n_units"),
        form,
        when(form != PLAIN, splits.first_unit).alias("prefix_units"),
        when(form != PLAIN, splits.second_unit - splits.first_unit).alias(
            "middle_units"
        ),
        _format_infilled_text(text, form, splits, config).alias("output"),
    )
    return (
        docs.select(
            struct("*").alias("doc"),
            make_valid_utf8(coalesce("text", lit(""))).alias("text"),
            _seeded_random_values(config.seed).alias("draws"),
        )
        .withColumn(
            "cuts",
            _find_split_points(text, random_values[0], random_values[1], config.unit),
        )
        .withColumn("form", chosen_form)
        .select(col("doc").withField(name, result).alias("doc"))
        .select("doc.*")
    )


def encode_infilled(
    docs: DataFrame,
    tokenizer_path: str,
    marker_ids: Mapping[str, int],
    config: InfillingConfig = InfillingConfig(),
) -> DataFrame:
    """Tokenize the output of `with_infilling` for training, returning `(doc_id, form, token_ids)`.

    `marker_ids` maps "prefix", "middle" and "suffix" to one token ID each, which need not be in
    the tokenizer's vocabulary. Parts are encoded separately, so no token spans a split point. Plain
    text is encoded whole, and null or empty text yields no tokens. Other columns are ignored.
    """
    if len(
        {marker_ids[part] for part in _PARTS if marker_ids.get(part, -1) >= 0}
    ) < len(_PARTS):
        raise ValueError(
            f"each of {_PARTS} needs an id of its own, not {dict(marker_ids)}"
        )
    marker_ids_by_form = {
        form: [marker_ids[part] for part in order]
        for form, order in _PART_ORDER_BY_FORM.items()
    }
    marker_pattern = re.compile("|".join(map(re.escape, config.markers.values())))
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, tokenizer_json, build_library_encoder
    )

    def split_on_markers(text: str, form: str) -> list[tuple[int, str]]:
        if form == PLAIN:
            return [(_NO_MARKER, text)]
        return list(zip(marker_ids_by_form[form], marker_pattern.split(text)[1:]))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            rows = list(
                map(
                    split_on_markers,
                    batch["text"].to_pylist(),
                    batch["form"].to_pylist(),
                )
            )
            markers, parts = zip(*(pair for row in rows for pair in row))
            (ids, offsets), markers = get_encoder()(
                pa.array(parts, pa.string())
            ), np.array(markers)
            has_marker = markers != _NO_MARKER
            ids = np.insert(ids, offsets[:-1][has_marker], markers[has_marker])
            offsets = (offsets + sizes_to_offsets(has_marker))[
                sizes_to_offsets([len(row) for row in rows])
            ]
            token_ids = build_token_ids_array(ids, offsets, packed=False)
            yield batch.drop_columns(["text"]).append_column("token_ids", token_ids)

    infilled_df = with_infilling(docs.select("doc_id", "text"), config).selectExpr(
        "CAST(doc_id AS BIGINT)", "infilled.form", "infilled.output AS text"
    )
    schema = f"doc_id long, form string, token_ids {token_ids_type(packed=False)}"
    return infilled_df.mapInArrow(encode_batches, schema)


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the `output` of `with_infilling`."""
    markers = config.markers

    def extract_part(part: str, next_part: str | None) -> Column:
        before_next_marker = (
            substring_index(output, markers[next_part], 1) if next_part else output
        )
        return substring_index(before_next_marker, markers[part], -1)

    def restore_order(order: tuple[str, ...]) -> Column:
        next_parts = dict(zip(order, order[1:]))
        return concat(*(extract_part(part, next_parts.get(part)) for part in _PARTS))

    return coalesce(
        *(
            when(form == name, restore_order(order))
            for name, order in _PART_ORDER_BY_FORM.items()
        ),
        output,
    )


def _seeded_random_values(seed: int) -> Column:
    """Return four unsigned 32-bit integers from the first half of the SHA-256 of `<seed>:<doc_id>`."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    digest = sha2(concat(lit(f"{seed}:"), doc_id), 256)
    hex_groups = (substring(digest, start, 8) for start in (1, 9, 17, 25))
    return array(*(conv(group, 16, 10).cast("long") for group in hex_groups))


def _find_split_points(
    text: Column, first_random: Column, second_random: Column, unit: TextUnit
) -> Column:
    """Return a `_SPLIT_FIELDS` struct: the unit count, and each split's unit and byte offsets."""

    def compute_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(unit)
        for texts, *random_arrays in batches:
            for rows in slice_texts(texts, MEGABYTE):
                chunked = ChunkedTexts(texts[rows], cache)
                splits = np.sort(
                    [
                        values[rows].to_numpy() % (chunked.counts + 1)
                        for values in random_arrays
                    ],
                    0,
                )
                fields = [chunked.counts, *splits, *map(chunked.bytes_in, splits)]
                yield pa.StructArray.from_arrays(fields, _SPLIT_FIELDS)

    fields_ddl = ", ".join(f"{field}: long" for field in _SPLIT_FIELDS)
    return arrow_udf(compute_splits, f"struct<{fields_ddl}>")(
        text, first_random, second_random
    )


def _format_infilled_text(
    text: Column, form: Column, splits: Column, config: InfillingConfig
) -> Column:
    # Slice as binary: seeking to a byte offset takes constant time regardless of text length.
    byte_offsets = [lit(0), splits.first_byte, splits.second_byte, octet_length(text)]
    parts = {
        part: substring(
            text.cast("binary"), (start + 1).cast("int"), (end - start).cast("int")
        )
        for part, start, end in zip(_PARTS, byte_offsets, byte_offsets[1:])
    }

    def concat_parts(order: tuple[str, ...]) -> Column:
        marked_parts = (
            concat(lit(config.markers[p]), parts[p].cast("string")) for p in order
        )
        return concat(*marked_parts)

    return coalesce(
        *(
            when(form == name, concat_parts(order))
            for name, order in _PART_ORDER_BY_FORM.items()
        ),
        text,
    )
