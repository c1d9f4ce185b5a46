"""Generate candidate PII spans and collect votes from pattern, checksum, gazetteer and context labelers.

A vote is 1 for PII, -1 for not PII, or 0 to abstain. Every regex runs in time linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

LABELERS = ("layout", "validity", "gazetteer", "context")
CONTEXT_CHARS = 32


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given and family names, street address terms, and email providers.
GIVEN_NAMES = _words("""
    ahmed alice ana andreas anna antonio barbara carlos carmen catherine charles daniel david elizabeth emily emma
    fatima françois hans isabel isabelle ivan jacques james jane javier jean jennifer john jose josé juan julia klaus
    laura linda luis manuel maria maría marie mary michael michel miguel mohammed nathalie olga patricia paul peter
    pierre priya richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""")
FAMILY_NAMES = _words("""
    becker bernard brown chen davis dubois durand fernandez fernández fischer garcia garcía gonzalez gonzález hernandez
    ivanov johnson jones khan kim lefebvre lopez lópez martin martinez martínez meyer miller moreau müller nguyen patel
    perez pérez rodriguez rodríguez rossi sanchez sánchez schmidt schneider silva singh smith taylor wagner wang weber
    williams wilson
""")
STREET_WORDS = _words("avenue boulevard court drive lane road street terrace")
STREET_SUFFIXES = ("allee", "gasse", "platz", "strasse", "straße", "weg")
MAIL_PROVIDERS = _words(
    "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo yandex"
)
# Words that indicate an organisation, place or salutation rather than a person's name.
NAME_STOPWORDS = _words("""
    airport apache avenue bank call city college company contact county dear foundation from general hello hi hospital
    hotel inc institute lake license ltd mount museum park public road saint san school street the university version
""")
# Role-based mailboxes, placeholder values, and keywords that precede non-PII numbers.
ROLE_MAILBOXES = _words("admin contact info noreply postmaster sales support webmaster")
PLACEHOLDERS = _words("changeme dummy example placeholder sample test todo your")
NON_PII_NUMBER_KEYWORDS = _words(
    "build chapter invoice isbn model order part release section serial sku ticket tracking version"
)
# Prefixes of payment card issuers and well-known access key formats.
CARD_ISSUER_PREFIXES = tuple(
    "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65".split()
)
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ip(value: str) -> bool:
    return ":" in value or all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
    )


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool | None:
    """Return False for SSN ranges that are never issued, and None (inconclusive) otherwise."""
    return False if re.match(r"000|666|9|...-00|.*-0000", value) else None


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 8 and (
        0 < len(_extract_digits(value)) < len(value) or value.startswith("AKIA")
    )


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _has_word(gazetteer: frozenset[str]) -> Callable[[str], bool]:
    return lambda value: not gazetteer.isdisjoint(_extract_words(value))


def _starts_with(*prefixes: str) -> Callable[[str], bool]:
    return lambda value: value.startswith(prefixes)


def _is_listed_street(value: str) -> bool:
    return any(
        word in STREET_WORDS or word.endswith(STREET_SUFFIXES)
        for word in _extract_words(value)
    )


def _is_listed_name(value: str) -> bool:
    """Check for a known given name as the first word. Family names alone also match companies and places."""
    return value.lower().split(" ")[0] in GIVEN_NAMES


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII. If a pattern has capture groups, the first matched group is the span."""

    name: str
    # Prefilter: texts that contain none of these characters are skipped.
    needs: str
    # A valid `standard` match is PII regardless of the votes. `looser` matches are only candidates.
    standard: str | None
    looser: str | None
    layout: str
    is_valid: Callable[[str], bool | None] | None
    cues: frozenset[str]
    is_listed: Callable[[str], bool] = _starts_with()
    is_harmless: Callable[[str], bool] = _starts_with()


_ANY_DIGIT = "0123456789"
_HEX = "[0-9a-fA-F]"
_NEXT_NAME = r" \p{Lu}\p{Ll}{1,20}\b"
KINDS = (
    PiiKind(
        "email",
        needs="@[(",
        standard=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        looser=r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,8}",
        layout=r".*[.\]) ][A-Za-z]{2,24}",
        is_valid=None,
        cues=_words("contact correo courriel email kontakt mail mailto reach write"),
        is_listed=_has_word(MAIL_PROVIDERS | GIVEN_NAMES | FAMILY_NAMES),
        is_harmless=_has_word(ROLE_MAILBOXES),
    ),
    PiiKind(
        "ip",
        needs=_ANY_DIGIT,
        standard=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        # Compressed IPv6 addresses must have an in-use prefix, to avoid matching qualified names in source code.
        looser=rf"(?<![\w:])(?:(?:{_HEX}{{1,4}}+:){{7}}{_HEX}{{1,4}}|(?:[23]{_HEX}{{3}}|(?i:f[cd]{_HEX}{{2}}|fe80)):"
        rf"(?:{_HEX}{{1,4}}+:){{0,5}}(?::{_HEX}{{1,4}}+){{1,6}})(?![\w:])",
        layout=r"(?:(?:[12][0-9]{2}|[1-9]?[0-9])(?:\.|$)){4}|[23fF][0-9a-fA-F]{3}:.*",
        is_valid=_is_ip,
        cues=_words("address client host ip login server"),
        is_harmless=_starts_with("0.", "127.", "255."),
    ),
    PiiKind(
        "card",
        needs=_ANY_DIGIT,
        standard=r"[0-9](?:[ -]?[0-9])+",
        looser=None,
        layout=r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})",
        is_valid=_is_card,
        cues=_words(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
        is_listed=lambda value: 14 <= len(_extract_digits(value)) <= 19
        and value.startswith(CARD_ISSUER_PREFIXES),
        is_harmless=_starts_with("0", "1", "7", "8", "9"),
    ),
    PiiKind(
        "phone",
        needs=_ANY_DIGIT,
        standard=r"\+[0-9][ ().0-9-]+[0-9]",
        looser=r"(?=[(0-9])(?<![0-9+)][ .-]?|\()(?![0-9]++(?:\.[0-9]++){3}(?!\.[0-9]))"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])(?:[0-9]{2,4}[ .-]){0,3}[0-9]{2,8}(?![ .-]?[0-9])",
        layout=r"\+[0-9]{1,3}[ .-].*|\([0-9]{2,5}\).*",
        is_valid=_is_phone,
        cues=_words(
            "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone whatsapp"
        ),
        is_harmless=_starts_with("(800)", "(888)", "0800", "800-", "888-"),
    ),
    PiiKind(
        "iban",
        needs=_ANY_DIGIT,
        standard=None,
        looser=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        layout=r"(?:.{4} )+.{1,4}",
        is_valid=_is_iban,
        cues=_words("account bank compte cuenta iban konto transfer"),
    ),
    PiiKind(
        "ssn",
        needs="-",
        standard=None,
        looser=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        layout=r".*",
        is_valid=_is_ssn,
        cues=_words("security social ssn taxpayer"),
    ),
    PiiKind(
        "secret",
        needs=":=_-IJ",
        standard=None,
        looser=r"""[:=](?<=(?i:key|passwd|password|secret|token)["']? {0,4}.) {0,4}["']?([\w/+=-]{8,}+)"""
        rf"|(?:{'|'.join(KEY_PREFIXES)})(?<=(?<![\w-])(?:{'|'.join(KEY_PREFIXES)}))[\w-]{{12,}}+(?:\.[\w-]{{12,}}+)*+",
        layout=r"[0-9a-fA-F]{16,}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).{16,}",
        is_valid=_looks_random,
        cues=_words("api auth authorization bearer passwd password secret token"),
        is_listed=_starts_with(*KEY_PREFIXES),
        is_harmless=_has_word(PLACEHOLDERS),
    ),
    PiiKind(
        "address",
        needs=_ANY_DIGIT,
        standard=None,
        looser=r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,20}){2,4}\b"
        rf"|\p{{Lu}}(?<!\w.)\p{{Ll}}{{4,40}}+(?<={'|'.join(STREET_SUFFIXES)}) [0-9]{{1,3}}[a-z]?\b"
        rf"(?:, [0-9]{{4,5}}{_NEXT_NAME})?",
        layout=r".* (?:Ave|Blvd|Dr|Ln|Rd|St)",
        is_valid=None,
        cues=_words("address deliver home live lives resides ship"),
        is_listed=_is_listed_street,
    ),
    PiiKind(
        "name",
        needs=" ",
        standard=None,
        looser=r"\p{Lu}(?<!\w.)(?:(?<=[DM])(?:rs?|s)\.|\p{Ll}{1,20}+)" + _NEXT_NAME,
        layout=r"(?:Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Señor|Señora)\.? .*",
        is_valid=None,
        cues=_words(
            "author customer dear name named nom nombre patient regards signed sincerely"
        ),
        is_listed=_is_listed_name,
        is_harmless=_has_word(NAME_STOPWORDS),
    ),
)


class Evidence(NamedTuple):
    """A span's kind, votes and shape features. Cardinality is low enough to aggregate a corpus into value counts."""

    kind: int
    layout: int
    validity: int
    gazetteer: int
    context: int
    # Shape features that the span classifier uses in addition to the votes.
    is_long: int
    is_grouped: int
    is_announced: int

    @property
    def votes(self) -> tuple[int, ...]:
        return self[1 : 1 + len(LABELERS)]


class Candidate(NamedTuple):
    start: int
    end: int
    certain: bool
    evidence: Evidence


_PATTERNS = [
    [
        pattern and regex.compile(pattern)
        for pattern in (kind.standard, kind.looser, kind.layout)
    ]
    for kind in KINDS
]
_THIRD_NAME_PATTERN = regex.compile(_NEXT_NAME)


def _vote(positive: object, negative: object) -> int:
    return -1 if negative else 1 if positive else 0


def _build_candidate(
    text: str, start: int, end: int, kind_idx: int, is_standard: bool
) -> Candidate:
    kind = KINDS[kind_idx]
    value = text[start:end]
    left_context = text[max(start - CONTEXT_CHARS, 0) : start]
    context_words = set(_extract_words(left_context))
    is_valid = kind.is_valid(value) if kind.is_valid else None
    evidence = Evidence(
        kind=kind_idx,
        layout=_vote(
            _PATTERNS[kind_idx][2].fullmatch(value),
            left_context[-1:].isalnum() or text[end : end + 1].isalnum(),
        ),
        validity=_vote(is_valid, is_valid is False),
        gazetteer=_vote(kind.is_listed(value), kind.is_harmless(value)),
        context=bool(context_words & kind.cues)
        - bool(context_words & NON_PII_NUMBER_KEYWORDS),
        is_long=int(len(value) > 12),
        is_grouped=int(not value.isalnum()),
        is_announced=int(left_context.rstrip(" \"'").endswith((":", "="))),
    )
    return Candidate(start, end, is_standard and is_valid is not False, evidence)


def _generate_candidates(text: str) -> Iterator[Candidate]:
    for kind_idx, (kind, (standard_pattern, loose_pattern, _)) in enumerate(
        zip(KINDS, _PATTERNS)
    ):
        if any(char in text for char in kind.needs):
            for pattern in filter(None, (standard_pattern, loose_pattern)):
                # Allow overlapping names: any capitalised word can start a two- or three-word name, even inside another.
                for match in pattern.finditer(text, overlapped=kind.name == "name"):
                    yield _build_candidate(
                        text,
                        *match.span(match.lastindex or 0),
                        kind_idx,
                        pattern is standard_pattern,
                    )
                    if kind.name == "name" and (
                        third_name_match := _THIRD_NAME_PATTERN.match(text, match.end())
                    ):
                        yield _build_candidate(
                            text, match.start(), third_name_match.end(), kind_idx, False
                        )


def find_candidates(text: str) -> list[Candidate]:
    """Return the candidate spans of every PII kind in the text, with their labeler votes.

    A span with no votes is dropped if it overlaps a span with a positive vote, unless it is `certain`.
    """
    spans = list(_generate_candidates(text))
    positive_mask = bytearray(len(text))
    for start, end, _, evidence in spans:
        if 1 in evidence.votes:
            positive_mask[start:end] = b"\1" * (end - start)
    return [
        span
        for span in spans
        if span.certain
        or any(span.evidence.votes)
        or 1 not in positive_mask[span.start : span.end]
    ]
