"""Label documents by their license notices using an exact set-similarity join.

A block of text matches a template if it contains a given fraction of the template's distinct word
bigrams. Blocks overlap by half and are at least twice as long as the template, so a notice is
fully contained in one block regardless of line wrapping. When templates for several licenses match
the same words, the one with the highest containment wins, with ties going to the longest.

The join follows PPJoin (Xiao et al. 2008). Bigrams are ordered by ascending corpus frequency. A
block can only match if it contains one of the template's first few bigrams (prefix filter), has
enough bigrams in total (length filter) and has enough from the first shared bigram onward
(positional filter). None of the filters produces false negatives. The templates are size-checked
and sent to every task, so no text is shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from cuadre.llm.batches import (
    MEGABYTE,
    build_byte_class_table,
    rebatch_by_size,
    split_words,
    make_text_udf,
)

LabelledTexts = Sequence[tuple[str, str]]
_TokenizedTexts = list[tuple[str, list[bytes]]]

# Phrases that identify a license when matched as an exact word sequence.
PHRASES: LabelledTexts = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# GNU license names and the standard notice sentence they appear in.
_GNU_NAMES = {
    "agpl": "GNU Affero General Public License",
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
}
_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free"
    " Software Foundation"
)
# Creative Commons conditions beyond attribution, with their spelling variants.
_CC_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": ("ShareAlike", "Share Alike"),
}
_CC_LABELS = ("cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd", "cc-by-sa")
# Labels that are a prefix of their license's SPDX identifier.
_SPDX_LABELS = "agpl apache-2 bsd cc0 gpl-2 gpl-3 isc lgpl mit mpl-2 unlicense".split()

# Standard notices and opening text of common licenses.
TEMPLATES: LabelledTexts = (
    *_GNU_NAMES.items(),
    *((label, _GNU_NOTICE.format(name)) for label, name in _GNU_NAMES.items()),
    *(
        (label, f"Creative Commons Attribution-{'-'.join(conditions)}")
        for label in _CC_LABELS
        for conditions in product(*map(_CC_CONDITIONS.get, label.split("-")[2:]))
    ),
    *((label, label) for label in _CC_LABELS),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_LABELS),
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by", "CC BY 4.0"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_PHRASE_TYPE = pa.struct({"label": "string", "word": "int64"})
_NOTICE_TYPE = pa.struct(
    {
        "label": "string",
        "template": "int64",
        "word": "int64",
        "containment": "double",
        "outdone": "bool",
    }
)
_SCAN_RESULT_SCHEMA = from_arrow_schema(
    pa.schema(
        {
            "n_words": "int64",
            "phrases": pa.list_(_PHRASE_TYPE),
            "notices": pa.list_(_NOTICE_TYPE),
        }
    )
).simpleString()
_WORD_BYTE_CLASSES = build_byte_class_table(
    lambda byte: byte >= 128 or chr(byte).isalnum()
)
# Sentinel id for an out-of-vocabulary word or bigram.
_OTHER = -1
# Shorter templates must match in full, because every word helps distinguish between licenses.
_MIN_PAIRS_FOR_FUZZY_MATCH = 10
_MAX_TEMPLATE_BYTES = 16 * MEGABYTE


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts | DataFrame = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `(doc_id, n_words, phrases, notices)` for each `(doc_id, text)` row.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. Word offsets
    are zero-based. `phrases` lists the `label` and starting `word` offset of each phrase match.
    `notices` lists each block that contains at least `threshold` of a template's bigrams, or all
    of them if the template has fewer than ten. Each notice has the `label`, the `template` index,
    the block's starting `word` offset, the `containment`, and an `outdone` flag that is set when a
    stronger match for another license supersedes it. Both lists are sorted by word offset.
    `templates` may be a DataFrame of `(label, text)`.

    Null or empty text yields zero words and empty lists. Duplicate rows are preserved, extra
    columns are ignored, and empty input returns an empty result.
    """
    if isinstance(templates, DataFrame):
        templates = _collect_templates(templates)
    templates, phrases = _tokenize_labelled_texts(templates), _tokenize_labelled_texts(
        phrases
    )
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], not {threshold}")
    if not all(words[1:] for _, words in templates) or not all(
        words for _, words in phrases
    ):
        raise ValueError("every phrase must have a word, and every template two")
    vocabulary = _Vocabulary.of(templates, phrases).rarest_first(docs)
    index = _build_prefix_index(
        [(label, vocabulary.pairs_of(words)) for label, words in templates], threshold
    )
    encoded_phrases = [
        (label, vocabulary.number(pa.array(words))) for label, words in phrases
    ]
    scan_udf = make_text_udf(
        partial(_scan, vocabulary, index, encoded_phrases), _SCAN_RESULT_SCHEMA
    )
    return docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def block_stride(num_bigrams: int) -> int:
    """Return the stride in words between a template's blocks. Each block spans two strides."""
    return 1 << (num_bigrams - 1).bit_length()


@dataclass(frozen=True)
class _Vocabulary:
    """Template and phrase words, plus the sorted codes and ranks of the template bigrams.

    Other bigrams cannot contribute to an overlap, so they are not assigned ids.
    """

    words: pa.Array
    codes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, templates: _TokenizedTexts, phrases: _TokenizedTexts) -> "_Vocabulary":
        words = sorted({word for _, words in templates + phrases for word in words})
        word_to_id = {word: i for i, word in enumerate(words)}
        bigrams = {bigram for _, words in templates for bigram in pairwise(words)}
        # The last code is a sentinel that keeps binary search results in bounds.
        codes = [
            *sorted(word_to_id[a] * len(words) + word_to_id[b] for a, b in bigrams),
            len(words) ** 2,
        ]
        return cls(pa.array(words, pa.binary()), np.array(codes), np.arange(len(codes)))

    def number(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.words).fill_null(_OTHER).to_numpy()

    def pairs_at(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the rank of the bigram starting at each word. Bigrams never span two texts."""
        is_known = word_ids != _OTHER
        is_bigram_start = is_known & np.roll(is_known, -1)
        is_bigram_start[offsets[offsets > 0] - 1] = False
        positions = np.flatnonzero(is_bigram_start)
        codes = (
            word_ids[positions].astype(np.int64) * len(self.words)
            + word_ids[positions + 1]
        )
        code_idx = np.searchsorted(self.codes, codes)
        bigrams = np.full(len(word_ids), _OTHER)
        bigrams[positions] = np.where(
            self.codes[code_idx] == codes, self.ranks[code_idx], _OTHER
        )
        return bigrams

    def pairs_of(self, template: list[bytes]) -> list[int]:
        word_ids = self.number(pa.array(template))
        return self.pairs_at(word_ids, np.array([0, len(word_ids)]))[:-1].tolist()

    def rarest_first(self, docs: DataFrame) -> "_Vocabulary":
        """Return a copy of the vocabulary with bigrams ranked by ascending corpus frequency."""

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(self.codes), np.int64)
            for batch in rebatch_by_size(batches, MEGABYTE):
                words, offsets = _tokenize(batch["text"])
                bigrams = self.pairs_at(self.number(words), offsets)
                np.add.at(counts, bigrams[bigrams != _OTHER], 1)
            yield pa.record_batch(
                {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = docs.select("text").mapInArrow(
            count_bigrams, "pair long, count long"
        )
        frequencies = dict(partial_counts.groupBy("pair").sum("count").collect())
        sort_order = np.argsort(
            [frequencies.get(bigram, 0) for bigram in self.ranks], kind="stable"
        )
        return _Vocabulary(self.words, self.codes, np.argsort(sort_order))


@dataclass(frozen=True)
class _Template:
    number: int
    label: str
    pairs: frozenset[int]
    needed: int


@dataclass(frozen=True, eq=False)
class _Match:
    """A block that matches a template. `pairs` holds their shared bigrams, keyed by position."""

    text: int
    start: int
    template: _Template
    overlap: int
    pairs: dict[int, int]

    @property
    def strength(self) -> tuple[float, int]:
        return self.overlap / len(self.template.pairs), self.overlap


# Maps block stride -> bigram -> templates whose prefix contains that bigram.
_PrefixIndex = dict[int, dict[int, list[_Template]]]


def _build_prefix_index(
    templates: list[tuple[str, list[int]]], threshold: float
) -> _PrefixIndex:
    index: _PrefixIndex = {}
    for template_id, (label, bigrams) in enumerate(templates):
        distinct_bigrams = sorted(set(bigrams))
        min_containment = (
            threshold if len(distinct_bigrams) >= _MIN_PAIRS_FOR_FUZZY_MATCH else 1
        )
        min_overlap = math.ceil(round(min_containment * len(distinct_bigrams), 9))
        template = _Template(template_id, label, frozenset(bigrams), min_overlap)
        templates_by_bigram = index.setdefault(block_stride(len(bigrams)), {})
        for bigram in distinct_bigrams[: len(distinct_bigrams) - min_overlap + 1]:
            templates_by_bigram.setdefault(bigram, []).append(template)
    return index


def _collect_templates(templates: DataFrame) -> LabelledTexts:
    """Collect the distinct, non-null templates to the driver in sorted order."""
    distinct_df = templates.select("label", "text").dropna().distinct()
    if (
        distinct_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) > _MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed {_MAX_TEMPLATE_BYTES} bytes; scan in parts"
        )
    return sorted(map(tuple, distinct_df.collect()))


def _tokenize_labelled_texts(texts: LabelledTexts) -> _TokenizedTexts:
    return [
        (label, _tokenize(pa.array([text]))[0].to_pylist()) for label, text in texts
    ]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)


def _scan(
    vocabulary: _Vocabulary,
    index: _PrefixIndex,
    phrases: list[tuple[str, np.ndarray]],
    texts: pa.Array,
) -> pa.StructArray:
    words, offsets = _tokenize(texts)
    word_ids = vocabulary.number(words)
    matches = list(_join_blocks(vocabulary.pairs_at(word_ids, offsets), offsets, index))
    columns = {"n_words": pa.array(np.diff(offsets))}
    for name, struct_type, hits in (
        ("phrases", _PHRASE_TYPE, _find_phrases(word_ids, offsets, phrases)),
        ("notices", _NOTICE_TYPE, _build_notices(matches)),
    ):
        hits_by_text = defaultdict(list)
        for text_idx, hit in sorted(hits, key=lambda item: item[1]["word"]):
            hits_by_text[text_idx].append(hit)
        columns[name] = pa.array(
            [hits_by_text[i] for i in range(len(texts))], pa.list_(struct_type)
        )
    return pa.record_batch(columns).to_struct_array()


def _find_phrases(
    word_ids: np.ndarray, offsets: np.ndarray, phrases: list[tuple[str, np.ndarray]]
) -> Iterator[tuple[int, dict]]:
    for label, phrase in phrases:
        starts = np.flatnonzero(word_ids == phrase[0])
        for i, word_id in enumerate(phrase):
            starts = starts[word_ids.take(starts + i, mode="clip") == word_id]
        for start, text_idx in zip(
            starts, np.searchsorted(offsets, starts, side="right") - 1
        ):
            if start + len(phrase) <= offsets[text_idx + 1]:
                yield text_idx, {"label": label, "word": start - offsets[text_idx]}


def _join_blocks(
    bigrams: np.ndarray, offsets: np.ndarray, index: _PrefixIndex
) -> Iterator[_Match]:
    """Probe the index with each block that contains a bigram from any template's prefix."""
    known_positions = np.flatnonzero(bigrams != _OTHER)
    for stride, templates_by_bigram in index.items():
        hits = known_positions[
            np.isin(bigrams[known_positions], list(templates_by_bigram))
        ]
        text_indices = np.searchsorted(offsets, hits, side="right") - 1
        block_starts = (hits - offsets[text_indices]) // stride * stride
        blocks = {
            *zip(text_indices, block_starts),
            *zip(text_indices, np.maximum(block_starts - stride, 0)),
        }
        for text_idx, start in sorted(blocks):
            block = bigrams[offsets[text_idx] : offsets[text_idx + 1]][
                start : start + 2 * stride
            ].tolist()
            for template, overlap in _probe(set(block) - {_OTHER}, templates_by_bigram):
                indexed_bigrams = enumerate(block, offsets[text_idx] + start)
                shared_bigrams = {
                    pos: bigram
                    for pos, bigram in indexed_bigrams
                    if bigram in template.pairs
                }
                yield _Match(text_idx, start, template, overlap, shared_bigrams)


def _probe(
    block: set[int], templates_by_bigram: dict[int, list[_Template]]
) -> Iterator[tuple[_Template, int]]:
    """Yield each template that the block matches, with the number of shared bigrams."""
    first_shared_pos: dict[_Template, int] = {}
    for position, bigram in enumerate(sorted(block)):
        for template in templates_by_bigram.get(bigram, ()):
            if len(block) >= template.needed:
                first_shared_pos.setdefault(template, position)
    for template, position in sorted(
        first_shared_pos.items(), key=lambda item: item[0].number
    ):
        if len(block) - position >= template.needed:
            overlap = len(block & template.pairs)
            if overlap >= template.needed:
                yield template, overlap


def _build_notices(matches: list[_Match]) -> Iterator[tuple[int, dict]]:
    """Yield notices, setting `outdone` if a stronger match for another label covers most bigrams."""
    matches_by_position = defaultdict(list)
    for match in matches:
        for position in match.pairs:
            matches_by_position[position].append(match)
    for match in matches:
        template = match.template
        conflicts = {
            (other, bigram)
            for position, bigram in match.pairs.items()
            for other in matches_by_position[position]
            if other.template.label != template.label
            and other.strength > match.strength
        }
        max_covered = max(Counter(other for other, _ in conflicts).values(), default=0)
        notice = {
            "label": template.label,
            "template": template.number,
            "word": match.start,
        }
        score_fields = {
            "containment": match.strength[0],
            "outdone": 2 * max_covered > match.overlap,
        }
        yield match.text, notice | score_fields
