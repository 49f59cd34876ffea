"""Personal data: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in the usual form.  A character-level bidirectional
LSTM with CRF transitions, trained on spans that the patterns label and on the same
phone and card numbers in other spellings, adds spans that depart from it.  It reads overlapping windows around digits and at signs, without
which there is no span of any kind; of a window only the middle counts, so that every
character is decided once, with the text on both sides.  Spans are then read from the
whole text's tags.  A span isn't added if it touches a span of the patterns or a number
of its own kind that failed its check, or if its digits can't be of its kind.

A null text counts as empty.  Copies get equal spans.  An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.sequence_tagger import SequenceTagger

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CLUE = re.compile("[0-9@]")
DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([-./\x20])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./\x20])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")

#: Characters of a window and of its middle, and the shortest span that the tagger adds.
WINDOW, MIDDLE, SHORTEST = 64, 32, 7
#: Documents that the tagger learns from, at most, and windows that it reads at a time.
TRAIN_ROWS, WINDOWS = 2_000, 2_048

#: Classes of characters; 0 stands before and after the text.
SIGNS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".", "-", "@", "+", "(", ")", "_%"]
OTHER_SIGN, OTHER_LETTER = len(SIGNS) + 1, len(SIGNS) + 2
CLASS = np.full(129, OTHER_SIGN)
for _i, _signs in enumerate(SIGNS):
    CLASS[[ord(s) for s in _signs]] = _i + 1
CLASS[128] = OTHER_LETTER


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    parts = re.findall("[0-9]+", value)
    return len(parts) == 4 and all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in parts)


def _is_card(value: str) -> bool:
    return 16 <= len(_digits(value)) <= 19 and passes_luhn(_digits(value))


def _is_phone(value: str) -> bool:
    return 8 <= len(_digits(value)) <= 15


#: Whether the digits of a value can be of each kind.
CHECKS = (lambda value: True, _is_ip, _is_card, _is_phone)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans as (kind, start, end), by kind and start, and the matches that failed the check of their kind."""
    spans, failed = [(0, *span) for span in _emails(text)], []
    for kind, pattern in enumerate((IP, CARD, PHONE), 1):
        for m in pattern.finditer(text):
            (spans if CHECKS[kind](m.group()) else failed).append((kind, *m.span()))
    return spans, failed


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the middles of the windows start, and the windows by class of character."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = CLASS[np.minimum(codes, 128)]
    clues = np.flatnonzero((classes == 3) | (classes == 8)) // MIDDLE
    middles = np.unique(np.concatenate((clues - 1, clues, clues + 1)))
    starts = middles[(middles >= 0) & (middles * MIDDLE < len(text))] * MIDDLE
    edge = (WINDOW - MIDDLE) // 2
    padded = np.concatenate((np.zeros(edge, int), classes, np.zeros(WINDOW, int)))
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def span_tags(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Tag 0 outside, 2k + 1 at the start of a span of kind k and 2k + 2 within."""
    tags = np.zeros(length, int)
    for kind, start, end in reversed(spans):
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def tagged_spans(starts: np.ndarray, tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of a text from the tags of its windows' middles."""
    places = (starts[:, None] + np.arange(MIDDLE)).ravel()
    edge = (WINDOW - MIDDLE) // 2
    tags = tags[:, edge : edge + MIDDLE].ravel()
    kinds = (tags + 1) // 2
    new = np.ones(len(tags), bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(tags)) - 1
    return [(int(kinds[i]) - 1, int(places[i]), int(places[j]) + 1) for i, j in zip(first, last, strict=True) if kinds[i]]


def respelled(text: str, spans: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with dots in card numbers and phone numbers without plus sign or country code, and its spans."""
    parts, new, last, length = [], [], 0, 0
    for n, (kind, start, end) in enumerate(sorted(spans, key=lambda span: span[1:])):
        if start < last:
            continue
        value = text[start:end]
        if KINDS[kind] == "card":
            value = ".".join(re.findall("[0-9]{1,4}", _digits(value)))
        elif KINDS[kind] == "phone" and not value[1:].isdigit():
            value = value[1:] if n % 2 else re.sub(r"^\+[0-9]+[\x20.-]*", "", value)
        parts += [text[last:start], value]
        length += start - last
        new.append((kind, length, length + len(value)))
        length, last = length + len(value), end
    return "".join([*parts, text[last:]]), new


def fit_tagger(texts: list[str], steps: int = 350) -> SequenceTagger:
    """A tagger that learns from the spans that the patterns find in `texts`."""
    rows, tags, edge = [np.zeros((0, WINDOW), int)], [np.zeros((0, WINDOW), int)], (WINDOW - MIDDLE) // 2
    examples = [(text, pattern_spans(text)[0]) for text in texts]
    examples += [respelled(text, spans) for text, spans in examples if any(kind >= 2 for kind, _, _ in spans)]
    for text, spans in examples:
        failed = pattern_spans(text)[1]
        starts, found = windows(text)
        own = np.concatenate((np.zeros(edge, int), span_tags(len(text), spans), np.zeros(WINDOW, int)))
        # A match that failed its check may still be a span that was mistyped or spelled otherwise: such windows
        # teach nothing.  Shorter numbers without any sign between their digits are no spans.
        open_ = [
            (0, i, j) for _, i, j in failed
            if j - i > SHORTEST and not (j - i < 16 and text[i:j].isdigit()) and not any(i < b and a < j for _, a, b in spans)
        ]
        unsure = np.concatenate((np.zeros(edge, int), span_tags(len(text), open_), np.zeros(WINDOW, int)))
        clear = ~unsure[starts[:, None] + np.arange(WINDOW)].any(axis=1)
        rows.append(found[clear])
        tags.append(own[starts[clear][:, None] + np.arange(WINDOW)])
    return SequenceTagger(OTHER_LETTER + 1, 2 * len(KINDS) + 1).fit(np.concatenate(rows), np.concatenate(tags), steps)


def _may_add(text: str, span: tuple[int, int, int], spans: list, failed: list) -> bool:
    """Whether a span that the tagger found stands beside those of the patterns."""
    kind, start, end = span
    value = text[start:end]
    cut = text[max(0, start - 1) : start + 1].isdigit() and start > 0 or text[end - 1 : end + 1].isdigit() and end < len(text)
    if end - start < SHORTEST or cut or not CLUE.search(value) or not CHECKS[kind](value):
        return False
    if KINDS[kind] == "phone" and DATE.match(value) or any(start < j and i < end for _, i, j in spans):
        return False
    # A match with too few or too many digits for a card or phone number says nothing about the span.
    touching = [text[i:j] for k, i, j in failed if k == kind and start < j and i < end]
    return not any(KINDS[kind] == "ip" or KINDS[kind] == "card" and 16 <= len(_digits(match)) <= 19 for match in touching)


def _added(texts: list[str], found: list, tagger: SequenceTagger) -> list[list[tuple[int, int, int]]]:
    """What the tagger adds to the spans found in each text."""
    read = [windows(text) for text in texts]
    rows = np.concatenate([r for _, r in read])
    tags = np.concatenate([tagger.decode(rows[i : i + WINDOWS]) for i in range(0, len(rows), WINDOWS)])
    added, first = [], 0
    for text, (spans, failed), (starts, _) in zip(texts, found, read, strict=True):
        new = tagged_spans(starts, tags[first : first + len(starts)])
        new = [(k, i, min(j, len(text))) for k, i, j in new]
        added.append([span for span in new if _may_add(text, span, spans, failed)])
        first += len(starts)
    return added


def find_personal_data(docs: DataFrame, tagger: SequenceTagger) -> DataFrame:
    """doc_id, spans by the patterns (pattern_spans) and all spans (spans) of `docs` (doc_id, text).

    Spans are written kind:start:end, with the end not included, in the order of kinds
    and starts, and joined by commas.  Positions count code points.
    """

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[k]}:{i}:{j}" for k, i, j in sorted(spans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [""] * len(batch), [""] * len(batch)
            places, texts = [], []
            for i, value in enumerate(batch.column("text")):
                text = value.as_py()
                if text and CLUE.search(text):
                    places.append(i)
                    texts.append(text)
            for first in range(0, len(texts), 200):
                part = texts[first : first + 200]
                found = [pattern_spans(text) for text in part]
                for i, (spans, _), new in zip(places[first : first + 200], found, _added(part, found, tagger), strict=True):
                    base[i], every[i] = written(spans), written(spans + new)
            columns = [batch.column("doc_id"), pa.array(base, pa.string()), pa.array(every, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pattern_spans", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, pattern_spans string, spans string")


def personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in every document, with the number of spans that the patterns find of each kind."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    sample = docs.filter(F.col("text").rlike("[0-9@]")).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(TRAIN_ROWS)
    tagger = fit_tagger([r["text"] for r in sample.select("text").toArrow().to_pylist()])
    found = find_personal_data(docs, tagger)
    count = {f"n_{k}": F.regexp_count("pattern_spans", F.lit(f"{k}:")).cast("long") for k in KINDS}
    return found.select("doc_id", *[c.alias(k) for k, c in count.items()], F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
