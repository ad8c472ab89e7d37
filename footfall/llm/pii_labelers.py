"""Noisy labeling functions that vote on whether a candidate span is PII.

There are three families: patterns and checksums validate the span's format, gazetteers look up its
tokens, and context labelers check the preceding words. None has to be accurate on its own.
"""

from __future__ import annotations

import re

from footfall.llm.label_model import ABSTAIN, NO, YES
from footfall.llm.pii_candidates import (
    Candidate,
    is_card_number,
    is_ip_address,
    is_phone_number,
)


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Strict regex for each PII kind that has a standard format.
_STRICT_FORMS = {
    "email": r".+(?:\.|dot[\])] ?)[A-Za-z]{2,24}",
    "ip": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}|(?:\w+:){7}\w+|[\w:]{4,}::[\w:]+",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\) ?)?[0-9]{1,12}(?:[ .-][0-9]{2,8}){0,4}",
    "secret": r"(?=.*[0-9A-Z])(?=.*[A-Za-z])[^<>{}()]{8,}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
}

# Gazetteers: common given names and surnames, street types, mail hosts, and access key prefixes.
_GIVEN_NAMES = _word_set(
    """ahmed alice ana anna antonio barbara carlos carmen charles claire daniel david elizabeth
    emily emma hans james jane jean jennifer john jose joseph juan julia klaus laura linda luis
    maria marie mary michael mohammed patricia paul peter pierre richard robert sarah sophie susan
    thomas wei william"""
)
_SURNAMES = _word_set(
    """anderson bernard brown chen davis dubois fernandez fischer garcia gonzalez johnson jones khan
    kim lee lopez martin martinez meyer miller moore nguyen patel rodriguez sanchez schmidt
    schneider singh smith taylor wang weber williams wilson"""
)
_STREET_TYPES = _word_set(
    "ave avenue blvd boulevard drive lane place rd road square st street way"
)
_MAIL_HOSTS = _word_set("aol gmail gmx hotmail icloud mail outlook proton yahoo")
_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "hf_", "sk-", "sk_", "xoxb-", "xoxp-")

# Tokens that mark a span as non-personal: role accounts, placeholders, places and organisations.
_IMPERSONAL_WORDS = {
    "email": _word_set("noreply postmaster webmaster"),
    "secret": _word_set("changeme placeholder redacted required your xxxxxxxx"),
    "name": _STREET_TYPES
    | _word_set("bank city college company inc license new north south the"),
}

# Context keywords that indicate each PII kind, and those that indicate a non-PII number or code.
_CUES = {
    "email": _word_set("contact email mail reach write"),
    "ip": _word_set("address client host ip server"),
    "card": _word_set("amex card credit debit mastercard visa"),
    "phone": _word_set("call cell fax mobile phone tel telephone"),
    "secret": _word_set("bearer credential key passwd password secret token"),
    "national_id": _word_set("security social ssn taxpayer"),
    "iban": _word_set("account bank iban transfer"),
    "name": _word_set("dear dr mr mrs ms name patient prof regards signed sincerely"),
    "address": _word_set("address deliver lives resides ship"),
    "birth_date": _word_set("birth birthday born dob"),
}
_COUNTER_CUES = _word_set(
    """build checksum commit invoice isbn order part posted published release serial sku updated
    version"""
)


def strict_form(span: Candidate) -> int:
    """Vote on whether the span matches the strict format for its kind."""
    pattern = _STRICT_FORMS.get(span.kind)
    return _to_vote(re.fullmatch(pattern, span.value)) if pattern else ABSTAIN


def checksum(span: Candidate) -> int:
    """Vote on whether the span's check digits, ranges or length are valid."""
    if span.kind == "card":
        return _to_vote(is_card_number(span.value))
    if span.kind == "phone":
        return _to_vote(is_phone_number(span.value))
    if span.kind == "ip" and "." in span.value:
        return _to_vote(is_ip_address(span.value))
    if span.kind == "iban":
        rotated = (span.value[4:] + span.value[:4]).replace(" ", "")
        return _to_vote(int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1)
    return ABSTAIN


def known_beginning(span: Candidate) -> int:
    """Vote on whether the span starts with a known given name or access key prefix."""
    if span.kind == "name":
        return _to_vote(extract_words(span.value)[0] in _GIVEN_NAMES)
    return (
        YES
        if span.kind == "secret" and span.value.startswith(_KEY_PREFIXES)
        else ABSTAIN
    )


def known_ending(span: Candidate) -> int:
    """Vote on whether the span ends with a known street type, surname or mail host."""
    last_words = extract_words(span.value)[-2:]
    if span.kind == "address":
        return _to_vote(last_words[-1] in _STREET_TYPES)
    if span.kind == "name" and last_words[-1] in _SURNAMES:
        return YES
    return (
        YES
        if span.kind == "email" and _MAIL_HOSTS.intersection(last_words)
        else ABSTAIN
    )


def impersonal(span: Candidate) -> int:
    """Vote NO on role accounts, placeholders, places and organisations."""
    return (
        NO
        if set(extract_words(span.value)) & _IMPERSONAL_WORDS.get(span.kind, set())
        else ABSTAIN
    )


def cue(span: Candidate) -> int:
    """Vote YES if a context keyword precedes the span, and NO on a date without one."""
    if _CUES[span.kind].intersection(extract_words(span.before)[-3:]):
        return YES
    return NO if span.kind == "birth_date" else ABSTAIN


def counter_cue(span: Candidate) -> int:
    """Vote NO if the preceding words indicate a version, order or serial number, or similar."""
    return (
        NO if _COUNTER_CUES.intersection(extract_words(span.before)[-2:]) else ABSTAIN
    )


LABELERS = (
    strict_form,
    checksum,
    known_beginning,
    known_ending,
    impersonal,
    cue,
    counter_cue,
)


def extract_words(text: str) -> list[str]:
    """Return the lowercased alphabetic tokens in the text."""
    return re.findall(r"[^\W\d_]+", text.lower())


def _to_vote(condition: object) -> int:
    return YES if condition else NO
