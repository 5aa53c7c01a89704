"""Detect and mask personally identifiable information (PII).

A regex finds candidate spans, a checksum or structural rule validates them, and context words raise
or lower their scores. Valid emails, IPv4 addresses, card numbers and international phone numbers
are always reported. Other kinds must reach a minimum score, which ambiguous kinds only do when a
context word is nearby.

Each row is scanned independently and in full, in linear time. A null text is treated as empty, and
duplicate rows get identical results. Span offsets are in code points and end-exclusive. Extra
columns pass through regardless of their names, and empty input returns no rows.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from leadmart.functions.text import ColumnOrName
from leadmart.llm import documents

MIN_SCORE = 0.5

# Characters searched for context words on each side of a span, and the resulting score adjustments.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

# Context words suggesting that a nearby number is a non-personal identifier.
IMPERSONAL_WORDS = frozenset(
    "order invoice serial sku isbn tracking version build commit".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


class Span(NamedTuple):
    """A detected PII span and its confidence score."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Rules for matching, validating and scoring one kind of PII."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context_words: str
    always_reported: bool = False


def passes_luhn(number: str) -> bool:
    """Return whether the digits pass the Luhn checksum (ISO/IEC 7812)."""
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and check digits (ISO 13616), ignoring spaces."""
    iban = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return ipaddress.IPv6Address(address) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_card(number: str) -> bool:
    return 13 <= len(_extract_digits(number)) <= 19 and passes_luhn(number)


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(number: str) -> bool:
    return (
        sum(d * w for d, w in zip(_extract_digits(number), (3, 7, 1) * 3, strict=True))
        % 10
        == 0
    )


def _is_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= 3 and 0 < len(_extract_digits(value)) < len(value)


def _make_regex_finder(
    pattern: str, group: int = 0
) -> Callable[[str], Iterator[tuple[int, int]]]:
    regex = re.compile(pattern)
    return lambda text: (match.span(group) for match in regex.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by matching backwards from `@`; trying every start is quadratic on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        local_part = _MAILBOX.match(text[min_start : domain.start()][::-1])
        if local_part:
            yield domain.start() - local_part.end(), domain.end()
        min_start = domain.end() if local_part else domain.start()


_find_iban_candidates = _make_regex_finder(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Find IBAN candidates, trimming trailing groups until the checksum passes.

    The match for a space-separated IBAN can include an uppercase word that follows it.
    """
    for start, end in _find_iban_candidates(text):
        while " " in text[start:end] and not passes_mod_97(text[start:end]):
            end = text.rindex(" ", start, end)
        yield start, end


_PHONE_WORDS = "phone telephone tel mobile cell fax call telefon téléphone teléfono"

# Patterns that must match at the start of a number put the lookbehind after the first digit, which
# keeps the scan for that digit fast.
RECOGNIZERS = (
    Recognizer(
        "email", _find_emails, bool, 0.9, "email mail contact courriel correo", True
    ),
    Recognizer(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        "ip address host client server",
        True,
    ),
    Recognizer(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.65,
        "card credit debit visa mastercard amex karte carte tarjeta",
        True,
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.65,
        _PHONE_WORDS,
        True,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.85,
        "iban bank account konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.5,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "routing_number",
        _make_regex_finder(r"[0-9](?<!\w.)[0-9]{8}\b"),
        _is_routing_number,
        0.25,
        "routing aba rtn",
    ),
    Recognizer(
        "national_phone",
        _make_regex_finder(
            r"[(0-9](?<![\w+.-].)[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}\b"
        ),
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        _make_regex_finder(
            r"[23](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        "ip ipv address host client server",
    ),
    Recognizer(
        "secret",
        _make_regex_finder(r"""[=:] {0,3}["']?([A-Za-z0-9_+/-]{16,}+)""", group=1),
        _is_high_entropy,
        0.3,
        "token secret password passwd key apikey bearer",
    ),
)


def detect_pii(text: ColumnOrName = "text", min_score: float = MIN_SCORE) -> Column:
    """Return the PII spans in a text column as an array of (`kind`, `start`, `end`, `score`)."""
    schema = "spans array<struct<kind: string, start: long, end: long, score: double>>"
    detect_udf = documents.make_text_udf(
        partial(_span_lists, min_score=min_score), schema
    )
    return detect_udf(documents.text_or_empty(text))["spans"]


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span with a tag such as `<EMAIL>`, preserving all columns."""
    mask_udf = documents.make_text_udf(
        partial(_mask_texts, min_score=min_score), "text string"
    )
    masked_text = mask_udf(documents.text_or_empty("doc.text"))["text"]
    return documents.replace_text(docs.select(struct("*").alias("doc")), masked_text)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, in `RECOGNIZERS` order and then by start offset.

    Spans from `always_reported` recognizers may overlap. Any other span is skipped if earlier spans
    fully cover it.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, end in recognizer.propose(text):
            if not recognizer.confirm(text[start:end]):
                continue
            score = _score_in_context(recognizer, text, start, end)
            if recognizer.always_reported or (
                score >= min_score and 0 in covered[start:end]
            ):
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _score_in_context(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_WORD.findall(context.lower()))
    score = recognizer.score
    if not words.isdisjoint(recognizer.context_words.split()):
        score += CONTEXT_BONUS
    if not words.isdisjoint(IMPERSONAL_WORDS):
        score -= CONTEXT_PENALTY
    return round(min(max(score, 0.0), 1.0), 2)


def _find_all(texts: pa.Array, min_score: float) -> Iterator[list[Span]]:
    """Yield each text's spans. Every kind needs a digit or `@`, so other texts are not scanned."""
    for text, may_match in zip(
        texts, pc.match_substring_regex(texts, "[0-9@]"), strict=True
    ):
        yield find_spans(text.as_py(), min_score) if may_match.as_py() else []


def _span_lists(texts: pa.Array, min_score: float) -> dict:
    return {"spans": list(_find_all(texts, min_score))}


def _mask_texts(texts: pa.Array, min_score: float) -> dict:
    masked_texts = []
    for text, spans in zip(texts.to_pylist(), _find_all(texts, min_score), strict=True):
        parts, offset = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= offset:
                parts += text[offset : span.start], f"<{span.kind.upper()}>"
            offset = max(offset, span.end)
        masked_texts.append("".join(parts) + text[offset:])
    return {"text": masked_texts}
