"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds the anchors, substrings that PII must contain: at-signs, digits,
URL schemes and keywords such as "iban". A small parser then expands each anchor to the full value
and validates it. Text without anchors needs no further processing.

Values of the same PII type are matched left to right and do not overlap. A candidate that matches
the pattern but fails validation is discarded entirely. Adjacent numbers parse as one such
candidate, so it is rescanned for card and phone numbers in standard formats, which are reported as
separate PII types.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pageledger.llm.columns import apply_elementwise, sanitize_text


class Span(NamedTuple):
    """The type and code point offsets of a PII value. The end offset is exclusive."""

    kind: str
    start: int
    end: int


class Anchor(NamedTuple):
    """The offsets of an anchor match. ``floor`` is the lowest offset its value may start at."""

    start: int
    end: int
    floor: int


class Candidate(NamedTuple):
    """A pattern match around an anchor, with its validation result."""

    start: int
    end: int
    is_valid: bool


Parser = Callable[[str, Anchor], Candidate | None]

_MAILBOX_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DIGIT_CHARS = frozenset(string.digits)

# Patterns that extend an anchor. Each is matched at a fixed offset in lowercase ASCII text.
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)+")
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEYWORD_SEPARATOR = r"(?: (?:no\.?|number))?[ :#=]{1,4}"


def _parse_email(text: str, anchor: Anchor) -> Candidate | None:
    start = _find_run_start(text, anchor, _MAILBOX_CHARS)
    domain = _DOMAIN.match(text, anchor.end)
    return (
        Candidate(start, domain.end(), True)
        if domain and start < anchor.start
        else None
    )


def _parse_ip_address(text: str, anchor: Anchor) -> Candidate | None:
    start = _find_run_start(text, anchor, _DIGIT_CHARS)
    tail = _IPV4_TAIL.match(text, anchor.start)
    if not tail or start == anchor.start:
        return None
    octets = (octet.lstrip("0") for octet in text[start : tail.end()].split("."))
    return Candidate(
        start, tail.end(), all(len(o) <= 3 and int(o or 0) <= 255 for o in octets)
    )


def _find_run_start(text: str, anchor: Anchor, allowed_chars: frozenset[str]) -> int:
    start = anchor.start
    while start > anchor.floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _make_anchored_parser(regex: re.Pattern, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values that start at their anchor. Only the digits are validated."""

    def parse(text: str, anchor: Anchor) -> Candidate | None:
        match = regex.match(text, anchor.start)
        return match and Candidate(*match.span(), is_valid(_digits(match[0])))

    return parse


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for values that follow a keyword. Capture group 1 holds the value."""
    regex = re.compile(pattern)

    def parse(text: str, anchor: Anchor) -> Candidate | None:
        if anchor.start and text[anchor.start - 1].isalnum():
            return None
        match = regex.match(text, anchor.end)
        return match and Candidate(*match.span(1), is_valid(match[1]))

    return parse


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def _is_phone_number(digits: str) -> bool:
    return 9 <= len(digits) <= 15


def _is_iban(value: str) -> bool:
    """Return whether the value has a valid IBAN length and ISO 7064 checksum."""
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


_parse_grouped_iban = _make_keyword_parser(
    _KEYWORD_SEPARATOR + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})\b"
)


def _parse_iban(text: str, anchor: Anchor) -> Candidate | None:
    """Parse an IBAN, dropping trailing groups until the checksum passes.

    The pattern can overmatch because the words after an IBAN look like additional groups.
    """
    candidate = _parse_grouped_iban(text, anchor)
    value = text[candidate.start : candidate.end] if candidate else ""
    while value and not _is_iban(value):
        value = value.rpartition(" ")[0]
    return (
        Candidate(candidate.start, candidate.start + len(value), True)
        if value
        else None
    )


# Maps each provider's access key prefix to a parser for the rest of the key.
_ACCESS_KEY_PARSERS = {
    "akia": _make_keyword_parser(r"([a-z0-9]{16})\b"),
    "aiza": _make_keyword_parser(r"([a-z0-9_-]{35})(?![a-z0-9_-])"),
    "ghp_": _make_keyword_parser(r"([a-z0-9]{36})\b"),
    "sk_live_": _make_keyword_parser(r"([a-z0-9]{24,}+)"),
    "xoxb-": _make_keyword_parser(r"([a-z0-9-]{24,}+)"),
}


def _parse_access_key(text: str, anchor: Anchor) -> Candidate | None:
    candidate = _ACCESS_KEY_PARSERS[text[anchor.start : anchor.end]](text, anchor)
    return candidate and candidate._replace(start=anchor.start)


_SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "postgres",
    "postgresql",
    "mysql",
    "redis",
)
_SECRET_KEYWORDS = (
    "token",
    "password",
    "passwd",
    "secret",
    "api_key",
    "apikey",
    "access_key",
)

# Maps each PII type to its anchors and parser.
_DETECTORS: dict[str, tuple[list[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": ([f".{digit}" for digit in string.digits], _parse_ip_address),
    "card": (
        list(string.digits),
        _make_anchored_parser(_GROUPED_DIGITS, _is_card_number),
    ),
    "phone": (
        [f"+{digit}" for digit in string.digits],
        _make_anchored_parser(_INTERNATIONAL_NUMBER, _is_phone_number),
    ),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            _KEYWORD_SEPARATOR + r"(\(?[0-9][ ().0-9-]+[0-9])",
            lambda v: 7 <= len(_digits(v)) <= 15,
        ),
    ),
    "iban": (["iban"], _parse_iban),
    "account": (
        ["account", "acct"],
        _make_keyword_parser(_KEYWORD_SEPARATOR + r"([0-9](?:-?[0-9]){7,16})\b"),
    ),
    "ssn": (
        ["ssn", "social security"],
        _make_keyword_parser(
            _KEYWORD_SEPARATOR
            + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
        ),
    ),
    "login": (
        [f"{scheme}://" for scheme in _SCHEMES],
        _make_keyword_parser(r"([^\s/:@]++:[^\s/@]++)@"),
    ),
    "secret": (
        list(_SECRET_KEYWORDS),
        _make_keyword_parser(
            r"""["']? ?[:=] ?["']?([a-z0-9_+/=-]{8,})""", lambda v: bool(_digits(v))
        ),
    ),
    "access_key": (list(_ACCESS_KEY_PARSERS), _parse_access_key),
}

# Formats that distinguish a number from adjacent ones. One in ten numbers passes the Luhn check, so
# space-separated groups only match if they start with a major card network's prefix.
_ADJOINING_PREFIX = "adjoining_"
_STANDARD_FORMATS = {
    "card": (
        re.compile(
            r"(?<![0-9-])(?:[0-9]{15,19}|[0-9]{4}(?:-[0-9]{4}){3}"
            r"|[3-6][0-9]{3}(?: [0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9-])"
        ),
        _is_card_number,
    ),
    "phone": (
        re.compile(r"\+[0-9](?:[ ().-]*+[0-9]){8,14}(?![.-]?[0-9])"),
        _is_phone_number,
    ),
}
PII_TYPES = (
    *_DETECTORS,
    *(_ADJOINING_PREFIX + pii_type for pii_type in _STANDARD_FORMATS),
)


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pii_type, (anchors, _) in _DETECTORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (pii_type, len(anchor)))
    automaton.make_automaton()
    return automaton


_ANCHOR_AUTOMATON = _build_automaton()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII value in ``text``.

    Spans are sorted by start offset, then in ``PII_TYPES`` order. Spans of different types may
    overlap. Null or empty text has no spans. Each text is scanned independently and in full,
    regardless of length, so duplicate rows get identical spans. An existing ``spans`` column is
    overwritten and other columns are preserved. Empty input produces empty output.
    """
    spans = apply_elementwise(
        find_spans, sanitize_text(), "array<struct<kind string, start long, end long>>"
    )
    return docs.withColumn("spans", spans)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each value ``find_personal_data`` detects with a type placeholder, e.g. ``[EMAIL]``.

    Overlapping values share the first value's placeholder. Null text stays null. All rows and all
    other columns are preserved.
    """
    masked = apply_elementwise(mask_text, sanitize_text(), "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    # Keep one character per code point so offsets still match the original text.
    normalized = text.encode("ascii", "replace").lower().decode()
    spans, last_end_by_type = [], defaultdict(int)
    for last_index, (pii_type, length) in _ANCHOR_AUTOMATON.iter(normalized):
        anchor = Anchor(
            last_index + 1 - length, last_index + 1, last_end_by_type[pii_type]
        )
        _, parse = _DETECTORS[pii_type]
        if anchor.start >= anchor.floor and (candidate := parse(normalized, anchor)):
            last_end_by_type[pii_type] = candidate.end
            if candidate.is_valid:
                spans.append(Span(pii_type, candidate.start, candidate.end))
            elif pii_type in _STANDARD_FORMATS:
                spans += _find_embedded_numbers(normalized, candidate, pii_type)
    return sorted(spans, key=lambda span: (span.start, PII_TYPES.index(span.kind)))


def _find_embedded_numbers(
    text: str, candidate: Candidate, pii_type: str
) -> Iterator[Span]:
    """Yield the valid numbers embedded in a digit sequence that failed validation as a whole."""
    regex, is_valid = _STANDARD_FORMATS[pii_type]
    start = candidate.start
    while match := regex.search(text, start, candidate.end):
        start = match.start() + 1
        if is_valid(_digits(match[0])):
            yield Span(_ADJOINING_PREFIX + pii_type, *match.span())
            start = match.end()


def mask_text(text: str) -> str:
    """Replace the PII in a single text with placeholders."""
    parts, cursor = [], 0
    for pii_type, start, end in find_spans(text):
        if start >= cursor:
            parts += [
                text[cursor:start],
                f"[{pii_type.removeprefix(_ADJOINING_PREFIX).upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
