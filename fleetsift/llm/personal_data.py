"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes with checksum validation find the high-confidence cases. A character-level tagger (see `tagger`) adds
what they miss: mistyped card numbers, phone numbers without a country code, obfuscated addresses. Regardless of the
regex matches, the tagger scans the full text of every document that could contain a plausible span.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, when
from pyspark.sql.pandas.types import from_arrow_schema

from fleetsift.llm.frames import (
    valid_utf8_text,
    broadcast_model,
    collect_training_sample,
    text_or_empty,
)
from fleetsift.llm.tagger import PADDING, Tagger, encode_symbols
from fleetsift.llm.words import split_batches_by_text_bytes

PII_TYPES = ("email", "ip", "card", "phone")

# (PII type, start, end) in code points, end exclusive.
Span = tuple[str, int, int]
# A span plus its `verified` flag.
Finding = tuple[str, int, int, bool]

# Patterns for each PII type. Emails are matched outwards from the `@`, which takes linear time on any input.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_VALID_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}
# Loose patterns that a span predicted by the tagger must match to be accepted.
_CANDIDATE_PATTERNS = {
    "email": re.compile(r"\S(?:@| ?[\[(]at[\])] ?)\w+\W+\w"),
    "ip": re.compile(r"^[0-9]{1,3}(?:\D{1,3}[0-9]{1,3}){3}$"),
    "card": re.compile(r"^(?:[0-9]\D?){13,19}$"),
    "phone": re.compile(r"^(?:\D{0,2}[0-9]){9,15}$"),
}
# Every plausible span contains an at sign, a spelled-out at sign, four digit groups, or nine closely spaced digits.
_PREFILTER_PATTERN = (
    r"@|[\[(]at[\])]|[0-9](?:[^0-9]{1,3}[0-9]{1,3}){3}|[0-9](?:[^0-9]{0,2}[0-9]){8}"
)

# Data augmentation for training windows: alternative formats for labelled spans, and non-PII numbers as negatives.
_FORMAT_AUGMENTATIONS: dict[str, Callable[[str], str]] = {
    "email": lambda text: text.replace("@", " [at] "),
    "ip": lambda text: text.replace(".", "[.]"),
    "card": lambda text: " ".join(re.findall("[0-9]{1,4}", text)),
    "phone": lambda text: re.sub(r"^\+[0-9]{1,2}[ .-]*", "", text),
}
_NON_PII_TEMPLATES = (
    "{0}",
    "{2}",
    "{0}.{1}",
    "{2}-{1:02}-{0:02}",
    "{0}:{1:02}",
    "{1}.{0}.{1}",
    "({2})",
    "{2}{0}",
    "{0},{2}",
)

_WINDOW, _BATCH_WINDOWS = 80, 48
_BATCH_BYTES = 2**21
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "verified": pa.bool_(),
    }
)
_RESULT_FIELDS = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN)})


def find_regex_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type that have a valid digit count."""
    cursor = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
    first_digit = min(
        (index for digit in string.digits if (index := text.find(digit)) >= 0),
        default=len(text),
    )
    for pii_type, pattern in _NUMBER_PATTERNS.items():
        for match in pattern.finditer(text, max(first_digit - 1, 0)):
            if (
                pii_type not in _VALID_DIGIT_COUNTS
                or sum(map(str.isdigit, match[0])) in _VALID_DIGIT_COUNTS[pii_type]
            ):
                yield pii_type, *match.span()


def is_valid(pii_type: str, text: str) -> bool:
    """Check that IP octets are at most 255, or that a card number passes the Luhn check. Other types always pass."""
    if pii_type == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255
            for octet in re.findall("[0-9]+", text)
        )
    if pii_type == "card":
        digits = [int(character) for character in reversed(text) if character.isdigit()]
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10 == 0
    return True


def train_tagger(
    documents: DataFrame,
    spans: Column | None = None,
    sample_rows: int = 4000,
    sample_bytes: int = 16 * 2**20,
    steps: int = 300,
) -> Tagger | None:
    """Train on at most `sample_rows` full texts, up to `sample_bytes` in total. Return None if no span is labelled.

    `spans` is an array of (kind, start, end) per document. By default, labels come from `find_regex_spans` without
    checksum validation, since a mistyped number is still PII.
    """
    may_contain_pii = (
        text_or_empty().rlike("[0-9@]")
        if spans is None
        else coalesce(size(spans) > 0, lit(False))
    )
    span_labels = lit(None).cast("string") if spans is None else spans
    examples = documents.select(
        may_contain_pii.alias("label"),
        valid_utf8_text().alias("text"),
        span_labels.alias("spans"),
    )
    sample = collect_training_sample(examples, sample_rows, sample_bytes).to_pylist()
    if spans is None:
        labelled = [
            (row["text"], list(find_regex_spans(row["text"]))) for row in sample
        ]
    else:
        labelled = [
            (row["text"], [tuple(span.values()) for span in row["spans"] or ()])
            for row in sample
        ]
    if not any(doc_spans for _, doc_spans in labelled):
        return None
    return Tagger.fit(_TrainingWindowSampler(labelled).draw, len(PII_TYPES) + 1, steps)


class _TrainingWindowSampler:
    """Samples training windows around spans of each PII type, around non-PII digits, and at random positions."""

    def __init__(self, labelled: Sequence[tuple[str, Sequence[Span]]]):
        self._text = (" " * _WINDOW).join(["", *(text for text, _ in labelled), ""])
        self._symbols, self._tags = np.full(
            len(self._text), PADDING, np.uint8
        ), np.zeros(len(self._text), np.uint8)
        spans_by_type, offset = {}, _WINDOW
        for text, spans in labelled:
            self._symbols[offset : offset + len(text)] = encode_symbols(text)
            for pii_type, start, end in spans:
                self._tags[offset + start : offset + end] = (
                    PII_TYPES.index(pii_type) + 1
                )
                spans_by_type.setdefault(pii_type, []).append(
                    (pii_type, offset + start, offset + end)
                )
            offset += len(text) + _WINDOW
        self._by_kind = list(spans_by_type.values())
        is_digit = (self._symbols >= ord("0")) & (self._symbols <= ord("9"))
        self._other_digits = np.flatnonzero(is_digit & (self._tags == 0))

    def draw(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        symbols, tags = np.stack(
            [self._window(rng) for _ in range(_BATCH_WINDOWS)], axis=2
        )
        return symbols, tags

    def _window(self, rng: np.random.Generator) -> np.ndarray:
        def random_choice(choices: Sequence):
            return choices[rng.integers(len(choices))]

        uniform, inserted, tag = rng.random(), "", 0
        start = end = int(rng.integers(_WINDOW, len(self._text) - _WINDOW))
        if uniform < 0.6:
            pii_type, start, end = random_choice(random_choice(self._by_kind))
            inserted = self._text[start:end]
            tag = PII_TYPES.index(pii_type) + 1
            inserted = (
                _FORMAT_AUGMENTATIONS[pii_type](inserted) if uniform < 0.2 else inserted
            )
        elif uniform < 0.75 and len(self._other_digits):
            start = end = int(random_choice(self._other_digits))
        elif uniform < 0.88 and not self._tags[start]:
            inserted = f" {random_choice(_NON_PII_TEMPLATES).format(*rng.integers([1, 1, 1000], [32, 13, 2100]))} "
        before = slice(start - _WINDOW, start)
        after = slice(end, end + _WINDOW)
        symbols = np.concatenate(
            [self._symbols[before], encode_symbols(inserted), self._symbols[after]]
        )
        tags = np.concatenate(
            [
                self._tags[before],
                np.full(len(inserted), tag, np.uint8),
                self._tags[after],
            ]
        )
        window_start = rng.integers(min(len(inserted), _WINDOW), _WINDOW + 1)
        return np.stack([symbols, tags])[:, window_start : window_start + _WINDOW]


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Return `doc_id` and `spans` for every row, including duplicates. Spans are in `PII_TYPES` order, then by start.

    A span has `kind`, `start` and `end` in code points (end exclusive), and is `verified` if a regex matched it and
    it passes `is_valid`. The tagger's spans are added unless they overlap a verified one. Null and empty texts have no
    spans; long texts are never truncated.
    """
    load_model = broadcast_model(documents.sparkSession, tagger)

    def detect_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in split_batches_by_text_bytes(batches, _BATCH_BYTES):
            spans = _detect_spans(batch["text"], model)
            yield pa.record_batch([batch["doc_id"], spans], schema=_RESULT_FIELDS)

    rows = documents.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return rows.mapInArrow(detect_pii, from_arrow_schema(_RESULT_FIELDS))


def mask_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a placeholder for its type, such as `[EMAIL]`.

    Overlapping spans share the placeholder of the one that starts first. Null texts and other columns are unchanged.
    """
    load_model = broadcast_model(documents.sparkSession, tagger)

    @arrow_udf("string")
    def mask_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            masked = []
            for chunk in split_batches_by_text_bytes(
                [pa.record_batch({"text": batch})], _BATCH_BYTES
            ):
                spans = _detect_spans(chunk["text"], model)
                masked += map(_mask_spans, chunk["text"].to_pylist(), spans)
            yield pa.array(masked, pa.string())

    return documents.withColumn(
        "text", when(col("text").isNotNull(), mask_pii(valid_utf8_text()))
    )


def _mask_spans(text: str, spans: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_spans(column: pa.Array, tagger: Tagger | None) -> list[list[Finding]]:
    texts = column.to_pylist()
    # Only tag rows that pass the prefilter; `_reconcile_spans` would reject every prediction in the others.
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(column, _PREFILTER_PATTERN)
    ).to_pylist()
    tagged = (
        dict(zip(candidate_rows, tagger.tag([texts[row] for row in candidate_rows])))
        if tagger and candidate_rows
        else {}
    )
    return [
        _reconcile_spans(text, tagged.get(row, ())) for row, text in enumerate(texts)
    ]


def _reconcile_spans(
    text: str, tagged: Sequence[tuple[int, int, int]]
) -> list[Finding]:
    spans = [
        (pii_type, start, end, True)
        for pii_type, start, end in find_regex_spans(text)
        if is_valid(pii_type, text[start:end])
    ]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for tag, start, end in tagged:
        pii_type, value = PII_TYPES[tag - 1], text[start:end]
        if (
            not any(covered[start:end])
            and _CANDIDATE_PATTERNS[pii_type].search(value)
            and (pii_type != "ip" or is_valid(pii_type, value))
        ):
            spans.append((pii_type, start, end, False))
    return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1]))
