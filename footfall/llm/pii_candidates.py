"""Extract candidate PII spans. The patterns favour recall, since labelers vote on the matches later.

Every search runs in time linear in the text length, even on adversarial input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "national_id", "iban", "name", "address", "birth_date")

_CONTEXT_CHARS = 40
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_DOTTED_QUAD = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"


class Candidate(NamedTuple):
    """A span in code points with its context. ``base`` is true if its format alone confirms PII."""

    kind: str
    start: int
    end: int
    base: bool
    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SpanDetector:
    """A regex detector for one PII kind. If the pattern has a capture group, that is the span.

    Matches that pass ``is_base`` are always reported. ``scan`` overrides the default regex search
    where that would backtrack quadratically or where extra logic is needed.
    """

    kind: str
    pattern: str
    is_base: Callable[[str], bool] | None = None
    scan: Callable[[str], Iterator[tuple[int, int]]] | None = None

    def candidates(self, text: str) -> Iterator[Candidate]:
        """Yield a candidate for each non-overlapping match, from left to right."""
        for start, end in (
            self.scan(text) if self.scan else _find_spans(self.pattern, text)
        ):
            value = text[start:end]
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            is_base = bool(self.is_base and self.is_base(value))
            yield Candidate(self.kind, start, end, is_base, before, value, after)


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def is_card_number(value: str) -> bool:
    """Return whether ``value`` has 14 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def is_ip_address(value: str) -> bool:
    """Return whether every octet of a dotted quad is at most 255."""
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_phone_number(value: str) -> bool:
    """Return whether ``value`` has 10 to 15 digits."""
    return 10 <= len(extract_digits(value)) <= 15


def _find_spans(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (match.span(match.re.groups) for match in re.finditer(pattern, text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then extend left over the local part, stopping at the previous address."""
    min_start = 0
    for at_sign_idx, end in _find_spans(_MAIL_DOMAIN, text):
        start = min_start + len(text[min_start:at_sign_idx].rstrip(_LOCAL_PART_CHARS))
        if start < at_sign_idx:
            yield start, end
        min_start = end if start < at_sign_idx else at_sign_idx + 1


def _find_dotted_quads(text: str) -> Iterator[tuple[int, int]]:
    return _find_spans(f"(?<![0-9]){_DOTTED_QUAD}", text)


def _find_names(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of the last two words in each run of two or three distinct capitalised words.

    Longer runs are treated as headings and skipped.
    """
    for start, end in _find_spans(r"\b[A-Z][a-z]++(?: [A-Z][a-z]++)++", text):
        words = text[start:end].split(" ", 3)
        if len(set(words)) == len(words) <= 3 and not text[end : end + 1].isalnum():
            yield end - len(" ".join(words[-2:])), end


DETECTORS = (
    SpanDetector("email", _MAIL_DOMAIN, bool, _find_emails),
    SpanDetector("ip", _DOTTED_QUAD, is_ip_address, _find_dotted_quads),
    SpanDetector("card", r"[0-9](?:[ -]?[0-9]){12,}", is_card_number),
    SpanDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
    SpanDetector(
        "email",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?: ?[\[(]dot[\])] ?[\w-]+|\.[\w-]+)+",
    ),
    SpanDetector("ip", r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
    SpanDetector(
        "phone", r"(?:\([0-9]{2,4}\) ?|\b[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b"
    ),
    SpanDetector(
        "secret",
        r"""(?i)(?:password|passwd|secret|token|key) ?[=:] ?["']?([^\s"']{6,})""",
    ),
    SpanDetector(
        "secret", r"\b(?:[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,4}[_-][A-Za-z0-9_-]{24,200})\b"
    ),
    SpanDetector("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    SpanDetector(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    SpanDetector("name", r"[A-Z][a-z]+ [A-Z][a-z]", scan=_find_names),
    SpanDetector("address", r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,4}\b"),
    SpanDetector(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    ),
)


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidate spans. Arrow prefilters the texts so Python scans only matches."""
    candidates: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for detector in DETECTORS:
        has_match = pc.match_substring_regex(texts, detector.pattern)
        for row_idx in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
            candidates[row_idx] += detector.candidates(texts[row_idx].as_py())
    return candidates
