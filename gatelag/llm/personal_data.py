"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over each text finds all anchors: at-signs, digits, URL schemes and identifier keywords.
Each anchor triggers its parsers from ``anchor_parsers``, which expand it to the value's boundaries and validate the
value. Rows are processed independently, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm.anchor_parsers import BASE_PII_TYPES, CONTEXTUAL_PII_TYPES, PiiType
from gatelag.llm.words import iter_text_blocks

ALL_PII_TYPES = BASE_PII_TYPES + CONTEXTUAL_PII_TYPES

Span = tuple[str, int, int]


class PiiScanner:
    """Scans text for the anchors of the given PII types and dispatches each hit to the matching parsers."""

    def __init__(self, pii_types: Sequence[PiiType]):
        self._kinds = pii_types
        type_indices_by_anchor = defaultdict(list)
        for type_index, pii_type in enumerate(pii_types):
            for anchor in pii_type.anchors:
                type_indices_by_anchor[anchor].append(type_index)
        self._automaton = ahocorasick.Automaton()
        for anchor, type_indices in type_indices_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), type_indices))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return (kind, start, end) spans in the order of the PII types, then by start offset."""
        text = text.encode().lower().decode()
        consumed_up_to = [0] * len(self._kinds)
        matches = []
        for last_index, (length, type_indices) in self._automaton.iter(text):
            start = last_index + 1 - length
            for type_index in type_indices:
                min_start = consumed_up_to[type_index]
                if start >= min_start and (
                    parsed := self._kinds[type_index].parse(
                        text, start, last_index + 1, min_start
                    )
                ):
                    consumed_up_to[type_index] = parsed.end
                    if parsed.is_valid:
                        matches.append((type_index, parsed.start, parsed.end))
        return [
            (self._kinds[type_index].name, start, end)
            for type_index, start, end in sorted(matches)
        ]


def find_personal_data(
    documents: DataFrame, pii_types: Sequence[PiiType] = ALL_PII_TYPES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of (kind, start, end) in ``pii_types`` order, then by start.

    Offsets are code point positions in the full text, and ends are exclusive. Matches of the same type are leftmost
    and non-overlapping, and no part of a match that fails validation is parsed again. Spans of different types may
    overlap. Null or empty texts have no spans. IDs may be null or duplicated, and empty input returns no rows.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PiiScanner(pii_types)
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        )
        for block in iter_text_blocks(batches):
            spans = pa.array(
                [scanner.spans(text) for text in block["text"].to_pylist()], spans_type
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "spans": spans})

    return _select_texts(documents).mapInArrow(
        scan_batches,
        "doc_id long, spans array<struct<kind: string, start: int, end: int>>",
    )


def mask_personal_data(
    documents: DataFrame, pii_types: Sequence[PiiType] = ALL_PII_TYPES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with every span from ``find_personal_data`` replaced by ``[kind]``.

    Overlapping spans merge into one placeholder, named after the span that starts first. Null texts become empty.
    """

    def mask_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PiiScanner(pii_types)
        for block in iter_text_blocks(batches):
            masked_texts = [
                _mask_spans(text, scanner.spans(text))
                for text in block["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "text": pa.array(masked_texts, pa.string())}
            )

    return _select_texts(documents).mapInArrow(mask_batches, "doc_id long, text string")


def _select_texts(documents: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
