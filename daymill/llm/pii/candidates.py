"""Generate candidate PII spans: base rule matches, and ambiguous matches for the labeling functions to vote on."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import regex

from daymill.llm.pii.gazetteers import HONORIFICS, Gazetteers

BASE_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*BASE_PII_KINDS, "national_id", "iban", "secret", "name", "address")


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``base`` is true if a base rule matched it."""

    kind: str
    start: int
    end: int
    base: bool


def extract_digits(value: str) -> str:
    return "".join(filter("0123456789".__contains__, value))


def is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_dotted_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


# (*SKIP) skips the rest of a run when no later start within it could match, keeping matching linear on long runs.
_EMAIL_PATTERN = regex.compile(
    r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
_BASE_NUMBER_RULES = (
    ("ip", regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), is_dotted_ip),
    ("card", regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"), is_card),
    (
        "phone",
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
)

_DIGIT_PATTERN = regex.compile("[0-9]")
_COUNTRY_CODE_PATTERN = r"(?:\+[0-9]{1,3}[ .-]?)?"
_NATIONAL_NUMBER_PATTERN = r"\(?[0-9]{2,5}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
_STREET_TYPE_PATTERN = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)"
_LOOSE_NUMBER_RULES = (
    ("card", regex.compile(r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})\b")),
    (
        "phone",
        regex.compile(
            rf"(?<![\w.+-]){_COUNTRY_CODE_PATTERN}{_NATIONAL_NUMBER_PATTERN}\b(?!\.[0-9])"
        ),
    ),
    ("phone", regex.compile(r"\b0[0-9](?:[ .][0-9]{2}){4}\b")),
    ("national_id", regex.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")),
    (
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
    ),
    (
        "address",
        regex.compile(
            r"\b[0-9]{1,5},? (?:\p{Lu}\p{Ll}{1,30} ){1,3}"
            + _STREET_TYPE_PATTERN
            + r"\b"
        ),
    ),
)
_OBFUSCATED_EMAIL_PATTERN = r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63})+"
_SECRET_ASSIGNMENT_PATTERN = r"""(?i)(?:key|passw(?:d|or[dt])|pwd|secret|token)["']? ?[:=] ?["']?\K[\w+/=@#$%&*!-]{6,}"""
# Each pattern runs only on texts that contain one of its marker substrings.
_PREFILTERED_RULES = (
    ("email", ("at]", "at)"), regex.compile(_OBFUSCATED_EMAIL_PATTERN)),
    (
        "ip",
        (":",),
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    ),
    ("secret", ("=", ":"), regex.compile(_SECRET_ASSIGNMENT_PATTERN)),
    ("secret", ("Bearer ",), regex.compile(r"Bearer \K[\w.+/=-]{16,}")),
)
_SECRET_TOKEN_PATTERN = regex.compile(r"[A-Za-z0-9_-]{16,}")
_HONORIFIC_LOOKBEHIND = (
    rf"(?<=\b(?:{'|'.join(sorted(map(str.capitalize, HONORIFICS)))})\.)"
)
_CAPITALISED_PHRASE_PATTERN = regex.compile(
    rf"\p{{Lu}}\p{{Ll}}++(?:(?:\.{_HONORIFIC_LOOKBEHIND})? \p{{Lu}}\p{{Ll}}++)+"
)
_WORD_PATTERN = regex.compile(r"\p{L}+")
# After this many words, a non-person word such as "University" starts a new span instead of disqualifying the name.
_FULL_NAME_WORDS = 3


def candidates(text: str, gazetteers: Gazetteers) -> list[Span]:
    """Return all base spans, followed by the ambiguous spans that do not overlap them."""
    base_spans = (
        [Span("email", *match.span(), True) for match in _EMAIL_PATTERN.finditer(text)]
        if "@" in text
        else []
    )
    patterns = [
        (kind, pattern)
        for kind, markers, pattern in _PREFILTERED_RULES
        if any(marker in text for marker in markers)
    ]
    has_digits = _DIGIT_PATTERN.search(text)
    if has_digits:
        patterns += _LOOSE_NUMBER_RULES
        for kind, pattern, is_valid in _BASE_NUMBER_RULES:
            base_spans += [
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    if has_digits or any(prefix in text for prefix in gazetteers.key_prefixes):
        patterns.append(("secret", _SECRET_TOKEN_PATTERN))
    ambiguous_spans = {
        Span(kind, *match.span(), False)
        for kind, pattern in patterns
        for match in pattern.finditer(text)
    }
    ambiguous_spans.update(_find_name_spans(text, gazetteers))
    coverage_mask = bytearray(len(text))
    for span in base_spans:
        coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return base_spans + sorted(
        span
        for span in ambiguous_spans
        if coverage_mask.find(1, span.start, span.end) < 0
    )


def _find_name_spans(text: str, gazetteers: Gazetteers) -> Iterator[Span]:
    """Yield names from capitalised phrases of any length. Single words must follow an honorific or be a given name."""
    for phrase in _CAPITALISED_PHRASE_PATTERN.finditer(text):
        word_matches = list(_WORD_PATTERN.finditer(text, *phrase.span()))
        words = [match[0].lower() for match in word_matches]
        honorific_indices = [
            i for i, word in enumerate(words[:-1]) if word in HONORIFICS
        ]
        for honorific_index, stop in pairwise(
            [-1, *honorific_indices, len(word_matches)]
        ):
            for start, end in pairwise(
                [*_find_name_starts(words, honorific_index + 1, stop, gazetteers), stop]
            ):
                if (
                    end - start > 1
                    or start == honorific_index + 1 > 0
                    or words[start] in gazetteers.given_names
                ):
                    yield Span(
                        "name",
                        word_matches[start].start(),
                        word_matches[end - 1].end(),
                        False,
                    )


def _find_name_starts(
    words: list[str], start: int, stop: int, gazetteers: Gazetteers
) -> Iterator[int]:
    """Yield the word indices at which candidate names start between two honorifics.

    A candidate starts at the first word, at a non-final given name that does not follow another given
    name, and at a non-person word that follows a full name.

    Each name ends where the next begins. If they overlapped, a higher-scoring suffix could leave the
    leading words unredacted, and a long list of names would take quadratic time.
    """
    for i in range(start, stop):
        word = words[i]
        follows_given_name = words[i - 1] in gazetteers.given_names
        starts_new_name = (
            word in gazetteers.given_names and not follows_given_name and i < stop - 1
        )
        if (
            i == start
            or starts_new_name
            or word in gazetteers.thing_words
            and i - start >= _FULL_NAME_WORDS
        ):
            start = i
            yield i
