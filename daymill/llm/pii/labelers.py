"""Labeling functions (labelers): cheap, noisy heuristics that vote PII (1), not PII (-1) or abstain (0) on a span."""

import ipaddress
import re
import zlib
from typing import NamedTuple

from daymill.llm.pii.candidates import Span, extract_digits, is_card, is_dotted_ip
from daymill.llm.pii.gazetteers import HONORIFICS, Gazetteers

FEATURE_BUCKETS = 1 << 14

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# The standard format for each kind of PII.
_STANDARD_FORMAT_PATTERNS = {
    "email": re.compile(r".+(?:\.|dot[\])] ?)[A-Za-z]{2,}"),
    "ip": re.compile(r"[0-9.]{7,15}|[0-9A-Fa-f]{4}:[0-9A-Fa-f:]{4,}"),
    "phone": re.compile(
        r"\+.{9,}|\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}"
    ),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "address": re.compile(r".+ (?:Street|Avenue|Road|Lane|Drive|Boulevard)"),
}
# Common false positives: dates, times, year ranges, amounts, a repeated digit, plain words and placeholders.
_NON_PII_PATTERN = re.compile(
    r"[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{1,2}(?::[0-9]{2}){2}|[12][0-9]{3}[ /-][12][0-9]{3}"
    r"|[1-9][0-9]{0,2}(?:[ .][0-9]{3})*[ .]000|([0-9])(?:\W?\1)+|[A-Za-z][a-z_-]+|[Xx*#]+"
)


class Mention(NamedTuple):
    """A span's text and context: the preceding characters, the preceding lowercase words and the next word, if any."""

    kind: str
    value: str
    lead: str
    before: list[str]
    after: list[str]


def extract_mention(text: str, span: Span) -> Mention:
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start].rpartition(
        "\n"
    )[2]
    words_before = _WORD_PATTERN.findall(left_context.lower())[-_CONTEXT_WORDS:]
    words_after = _WORD_PATTERN.findall(
        text[span.end : span.end + _CONTEXT_CHARS].lower()
    )[:1]
    return Mention(
        span.kind, text[span.start : span.end], left_context, words_before, words_after
    )


def customary_form(mention: Mention, _: Gazetteers) -> int:
    return int(
        mention.kind in _STANDARD_FORMAT_PATTERNS
        and _STANDARD_FORMAT_PATTERNS[mention.kind].fullmatch(mention.value) is not None
    )


def other_form(mention: Mention, _: Gazetteers) -> int:
    return -int(
        mention.kind != "name" and _NON_PII_PATTERN.fullmatch(mention.value) is not None
    )


def validity(mention: Mention, _: Gazetteers) -> int:
    """Validate checksums and numeric ranges, abstaining for kinds that have neither."""
    validator = {"card": is_card, "iban": _is_iban, "ip": _is_ip}.get(mention.kind)
    return 0 if validator is None else 1 if validator(mention.value) else -1


def key_prefix(mention: Mention, gazetteers: Gazetteers) -> int:
    return int(
        mention.kind == "secret"
        and len(mention.value) >= 20
        and mention.value.startswith(gazetteers.key_prefixes)
    )


def given_name(mention: Mention, gazetteers: Gazetteers) -> int:
    return int(
        mention.kind == "name"
        and mention.value.lower().split()[0] in gazetteers.given_names
    )


def surname(mention: Mention, gazetteers: Gazetteers) -> int:
    """Vote PII if a name ends in a known surname or, for longer names, contains one after the second word."""
    words = mention.value.lower().split()
    return int(
        mention.kind == "name"
        and not gazetteers.surnames.isdisjoint(words[2:] or words[-1:])
    )


def thing_word(mention: Mention, gazetteers: Gazetteers) -> int:
    return -int(
        mention.kind == "name"
        and not gazetteers.thing_words.isdisjoint(mention.value.lower().split())
    )


def cue_nearby(mention: Mention, gazetteers: Gazetteers) -> int:
    """Vote PII for a plausible span after a cue word, and not PII if there is no cue and no evidence in its value."""
    if not gazetteers.cues[mention.kind].isdisjoint(mention.before):
        return int(not other_form(mention, gazetteers))
    return -int(
        all(
            labeler(mention, gazetteers) <= 0
            for labeler in (customary_form, validity, key_prefix, given_name, surname)
        )
    )


def introduced(mention: Mention, gazetteers: Gazetteers) -> int:
    """Vote PII after a prefix such as ``password=``, ``Phone:`` or ``Dr.``, unless the value has a non-PII format."""
    if (
        not mention.before
        or mention.before[-1] not in gazetteers.cues[mention.kind]
        or other_form(mention, gazetteers)
    ):
        return 0
    return int(
        mention.before[-1] in HONORIFICS
        or mention.lead.rstrip(" \"'").endswith((":", "="))
    )


def counter_cue(mention: Mention, gazetteers: Gazetteers) -> int:
    return -int(
        mention.kind != "name"
        and not gazetteers.counter_cues.isdisjoint(mention.before[-2:])
    )


PATTERN_LABELERS = (customary_form, other_form, validity)
GAZETTEER_LABELERS = (key_prefix, given_name, surname, thing_word)
CONTEXT_LABELERS = (cue_nearby, introduced, counter_cue)
LABELERS = (*PATTERN_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def apply_labelers(mention: Mention, gazetteers: Gazetteers) -> list[int]:
    return [labeler(mention, gazetteers) for labeler in LABELERS]


def features_of(mention: Mention, votes: list[int]) -> list[int]:
    """Return feature indices, hashed per PII kind, for the votes and the span's shape, length and adjacent words."""
    shape = re.sub("[0-9]+", "9", _WORD_PATTERN.sub("a", mention.value))
    feature_names = [
        *(f"vote {i} {vote}" for i, vote in enumerate(votes) if vote),
        f"votes {votes}",
        f"shape {shape}",
        f"length {len(mention.value).bit_length()}",
        f"digits {len(extract_digits(mention.value))}",
        f"before {mention.before[-1:]}",
        f"after {mention.after}",
    ]
    return [
        zlib.crc32(f"{mention.kind} {name}".encode()) % FEATURE_BUCKETS
        for name in feature_names
    ]


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ip(value: str) -> bool:
    if "." in value:
        return is_dotted_ip(value)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
