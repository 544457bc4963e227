"""PII detection: one Aho-Corasick pass finds anchors, and a parser per kind expands them to spans.

A parser takes the text, the anchor's offsets and the first unconsumed offset for its kind.
It returns the offsets of the parsed span and whether it is valid. Consumed text is never parsed
again for that kind, valid or not.

A kind such as 'card_in_run' is a fallback for the base kind before its first underscore, and is
reported only where the base kind has not already covered the span. Adjacent numbers, as in a
table row, parse as a single invalid run and would otherwise go undetected.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick

ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], ParseResult]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
# Card number formats: contiguous digits, or 4-4-4-4 or 4-6-5 groups starting with an issuer digit.
_FORMATTED_CARD = re.compile(
    r"(?<![0-9-])(?:[0-9]{13,19}"
    r"|[3-6][0-9]{3}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?![0-9])"
)
# The longest phone number of valid length that is followed by a space and another number.
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?=\.? +[(0-9])")
# The documented formats of AWS access key IDs and GitHub personal access tokens.
_ACCESS_KEY = re.compile(r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b")


class Span(NamedTuple):
    """A PII match over the half-open range `[start, end)`, in code points."""

    kind: str
    start: int
    end: int

    @property
    def family(self) -> str:
        """The base PII kind, such as 'card' for 'card_in_run'."""
        return self.kind.partition("_")[0]


def _parse_email(text: str, start: int, end: int, min_start: int) -> ParseResult:
    local_start = start
    while local_start > min_start and text[local_start - 1] in _EMAIL_LOCAL_CHARS:
        local_start -= 1
    domain = local_start < start and _DOMAIN.match(text, end)
    return (local_start, domain.end(), True) if domain else (start, end, False)


def _parse_card_in_digit_run(
    text: str, start: int, end: int, min_start: int
) -> ParseResult:
    if (card := _FORMATTED_CARD.match(text, start)) and _is_card(card[0]):
        return *card.span(), True
    return *_NUMBER.match(text, start).span(), False


def _make_anchored_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Parser:
    """Build a parser for values that start with the anchor."""

    def parse(text: str, start: int, end: int, min_start: int) -> ParseResult:
        match = pattern.match(text, start)
        return (*match.span(), is_valid(match[0])) if match else (start, end, False)

    return parse


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for the value (group 1) after a keyword, which must not start mid-word."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, min_start: int) -> ParseResult:
        is_inside_word = text[start].isalpha() and text[start - 1 : start].isalpha()
        match = None if is_inside_word else regex.match(text, end)
        return (*match.span(1), is_valid(match[1])) if match else (start, end, False)

    return parse


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _has_non_alpha_chars(value: str) -> bool:
    return not value.rstrip(".!?").isalpha()


def _expand_case_variants(*keywords: str) -> list[str]:
    return [
        variant
        for word in keywords
        for variant in (word, word.capitalize(), word.upper())
    ]


_LABEL_SUFFIX_PATTERN = r"(?: (?i:number|no\.?))?[ :#=]{1,4}"
_STREET_SUFFIX_PATTERN = (
    r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Way|Square)"
)

# Each kind's anchors and parser, in the order in which spans are reported.
_RULES: dict[str, tuple[list[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (list(string.digits), _make_anchored_parser(_DOTTED_NUMBERS, _is_ipv4)),
    "card": (list(string.digits), _make_anchored_parser(_DIGIT_GROUPS, _is_card)),
    "phone": (["+"], _make_anchored_parser(_PHONE, _is_phone)),
    "card_in_run": (list(string.digits), _parse_card_in_digit_run),
    "phone_in_run": (["+"], _make_anchored_parser(_LEADING_PHONE, bool)),
    "phone_national": (
        _expand_case_variants("phone", "telephone", "tel", "mobile", "fax"),
        _make_keyword_parser(
            r"\.?" + _LABEL_SUFFIX_PATTERN + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){8,14})\b"
        ),
    ),
    "login": (["://"], _make_keyword_parser(r"([^\s/?#@]++)@")),
    "ipv6": (["://["], _make_keyword_parser(r"([0-9A-Fa-f:.]++)\]", _is_ipv6)),
    "street": (
        _expand_case_variants("address", "lives at"),
        _make_keyword_parser(
            rf"(?: is)?[ :]{{1,3}}([0-9]{{1,5}} (?:[A-Z][a-z]+ ){{1,3}}{_STREET_SUFFIX_PATTERN})\b"
        ),
    ),
    "iban": (
        _expand_case_variants("iban", "account"),
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _is_iban,
        ),
    ),
    "account": (
        _expand_case_variants("account", "acct", "passport", "ssn"),
        _make_keyword_parser(_LABEL_SUFFIX_PATTERN + r"([0-9](?:-?[0-9]){7,19})\b"),
    ),
    "secret": (
        _expand_case_variants(
            "password", "passwd", "secret", "token", "api_key", "apikey"
        ),
        _make_keyword_parser(
            r"""["']? ?[:=] ?["']?([^\s"',;&\[\]]{8,})""", _has_non_alpha_chars
        ),
    ),
    "key": (["AKIA", "ghp_"], _make_anchored_parser(_ACCESS_KEY, bool)),
}
PII_KINDS = tuple(_RULES)


class PiiScanner:
    """Finds PII spans of all kinds in a single pass over a text."""

    def __init__(self):
        parsers_by_anchor = defaultdict(list)
        for kind, (anchors, parse) in _RULES.items():
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the valid spans, sorted by kind and then by start offset."""
        matches = []
        cursors = dict.fromkeys(PII_KINDS, 0)
        covered_until = dict.fromkeys(PII_KINDS, 0)
        for last_index, (length, parsers) in self._automaton.iter(text):
            anchor_start = last_index + 1 - length
            for kind, parse in parsers:
                if anchor_start >= cursors[kind]:
                    start, cursors[kind], is_valid = parse(
                        text, anchor_start, last_index + 1, cursors[kind]
                    )
                    span = is_valid and Span(kind, start, cursors[kind])
                    if span and span.end > covered_until[span.family]:
                        matches.append(span)
                        covered_until[span.family] = span.end
        return sorted(
            matches, key=lambda span: (PII_KINDS.index(span.kind), span.start)
        )
