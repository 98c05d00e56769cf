"""Gazetteers (word lists) for the labeling functions. Supply larger, lowercase lists for real multilingual data."""

from collections.abc import Mapping
from dataclasses import dataclass, field


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = _parse_word_set("""
    alice andrew anna antonio barbara bob camille carlos carmen charles christopher claire daniel david elizabeth
    emily emma francisco george hans isabel jacques james jane javier jean jennifer jessica john jorge joseph josé
    juan julia karen klaus laura linda lucas luis manuel maria marie mary maría matthew michael michel monika
    nathalie nicolas olivia pablo patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang
""")
SURNAMES = _parse_word_set("""
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález hernández
    hoffmann jackson johnson jones laurent lefebvre lopez lópez martin martinez martínez meyer miller moore moreau
    müller pérez rodriguez rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner weber williams
    wilson
""")
# Titles that precede a person's name.
HONORIFICS = _parse_word_set(
    "dr frau herr madame mlle mme monsieur mr mrs ms prof señor señora sr sra"
)
# Words indicating that a capitalised phrase names an organisation, place or other non-person entity.
NON_PERSON_WORDS = _parse_word_set("""
    airport avenue bank bridge church college commons company corporation county foundation hospital inc institute
    licence license ltd museum park prize public road school square station street university version
""")
# Prefixes of provider-issued API keys and tokens.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Context words that typically precede each kind of PII.
CONTEXT_CUES = {
    "email": _parse_word_set("contact correo courriel email mail write"),
    "ip": _parse_word_set("address client host ip ipv login server"),
    "card": _parse_word_set(
        "amex card carte credit kreditkarte mastercard tarjeta visa"
    ),
    "phone": _parse_word_set(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _parse_word_set("social security ssn taxpayer"),
    "iban": _parse_word_set("account compte cuenta iban konto transfer"),
    "secret": _parse_word_set(
        "apikey bearer contraseña key passwd password passwort pwd secret token"
    ),
    "name": _parse_word_set(
        "author contact dear name nom nombre patient regards signed sincerely"
    )
    | HONORIFICS,
    "address": _parse_word_set("address adresse deliver dirección lives resides ship"),
}
# Context words that typically precede a non-PII number or code.
NEGATIVE_CUES = _parse_word_set(
    "build checksum commit digest doi hash invoice isbn order page release serial sha sku version"
)


@dataclass(frozen=True)
class Gazetteers:
    given_names: frozenset[str] = GIVEN_NAMES
    surnames: frozenset[str] = SURNAMES
    thing_words: frozenset[str] = NON_PERSON_WORDS
    key_prefixes: tuple[str, ...] = KEY_PREFIXES
    cues: Mapping[str, frozenset[str]] = field(default_factory=CONTEXT_CUES.copy)
    counter_cues: frozenset[str] = NEGATIVE_CUES
