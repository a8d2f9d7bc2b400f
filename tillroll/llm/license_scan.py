"""Detect licence statements using prioritized regex rules.

A rule runs only if the text contains one of its keywords, so most texts skip regex matching entirely.
When detections overlap, the one with the higher priority suppresses the other.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_rules import RULES, LicenseRule
from tillroll.llm.text_batches import map_text_batches
from tillroll.llm.words import SPLIT_AT_SYMBOLS

_RESULT_TYPE = """struct<n_words: bigint, detections: array<
    struct<start: bigint, end: bigint, rule: int, label: string, priority: double, suppressed: boolean>>>"""


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning the zero-based word range ``[start, end)``."""

    start: int
    end: int
    rule: int
    label: str
    priority: float
    suppressed: bool = False


_DETECTION_FIELDS = zip(
    Detection._fields,
    (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.bool_()),
)
_ARROW_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(pa.struct(list(_DETECTION_FIELDS)))}
)


def with_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add or replace ``n_words``, ``detections`` (all matches, in text order), ``licenses`` and ``score``.

    ``licenses`` holds the sorted, distinct labels of unsuppressed detections, and ``score`` is their highest
    priority, or 0 if there are none. Null text is treated as empty. Rows are processed independently, so
    duplicates and null ids are preserved.
    """
    scan_result = map_text_batches(lambda: LicenseScanner(rules).scan_all, _RESULT_TYPE)
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    summary_columns = {
        "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
        "score": F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0.0)),
    }
    return docs.withColumns(
        {name: scan_result[name] for name in ("n_words", "detections")}
    ).withColumns(summary_columns)


class LicenseScanner:
    """Scan texts for licences, lazily compiling each rule's pattern on its first keyword match."""

    def __init__(self, rules: Sequence[LicenseRule] = RULES):
        self.rules = rules
        self._compiled: dict[int, re.Pattern] = {}
        self._rules_of: dict[bytes, list[int]] = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._rules_of[keyword.encode()].append(rule_index)
        self._keywords = frozenset(self._rules_of)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and detections for a UTF-8 text."""
        words = text.translate(SPLIT_AT_SYMBOLS).split()
        rule_indices = {
            index
            for keyword in self._keywords.intersection(words)
            for index in self._rules_of[keyword]
        }
        if not rule_indices:
            return len(words), []
        normalized = f" {b' '.join(words).decode()} "
        return len(words), resolve_overlaps(
            [
                match
                for index in rule_indices
                for match in self._matches(index, normalized)
            ]
        )

    def scan_all(self, texts: pa.Array) -> pa.Array:
        """Run :meth:`scan` on each text in a batch."""
        return pa.array(
            [self.scan(text) for text in texts.cast(pa.large_binary()).to_pylist()],
            _ARROW_RESULT_TYPE,
        )

    def _matches(self, rule_index: int, normalized: str) -> Iterator[Detection]:
        rule = self.rules[rule_index]
        start = 0
        char_offset = 0
        if rule_index not in self._compiled:
            self._compiled[rule_index] = re.compile(f" (?:{rule.pattern})(?= )")
        for match in self._compiled[rule_index].finditer(normalized):
            start = start + normalized.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield Detection(
                start,
                start + match[0].count(" "),
                rule_index,
                match.expand(rule.label),
                rule.priority,
            )


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Return all detections in text order, with ``suppressed`` set to resolve overlaps.

    A detection is suppressed if it overlaps an unsuppressed one of higher priority, or is contained in an
    unsuppressed one of equal priority. Ties on identical spans go to the earlier rule.
    """
    priority_by_pos = {}
    max_end_by_pos = {}
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.end, d.rule)
    ):
        span = range(detection.start, detection.end)
        overlaps_higher_priority = any(
            priority_by_pos.get(pos, 0) > detection.priority for pos in span
        )
        suppressed = (
            overlaps_higher_priority
            or max_end_by_pos.get(detection.start, 0) >= detection.end
        )
        if not suppressed:
            for pos in span:
                priority_by_pos[pos], max_end_by_pos[pos] = detection.priority, max(
                    max_end_by_pos.get(pos, 0), detection.end
                )
        resolved.append(detection._replace(suppressed=suppressed))
    return sorted(resolved)
