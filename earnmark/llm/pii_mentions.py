"""PII mention extraction for a single text: rule-based matches and candidate identifiers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import xxhash

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behind does not affect the matches; it keeps a long run of digits from being retried at every digit.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE_CHARACTER = re.compile(r"[0-9@\[(]")
_IDENTIFIER = re.compile(
    r"""(?<![\w.%+-])(?:
        (?P<address> [\w.%+-]++ (?:@|\ ?[\[(]at[\])]\ ?) [\w-]++ (?: (?:\.|\ ?[\[(]dot[\])]\ ?) [\w-]++ )*+ )
      | (?P<code> (?=[A-Za-z_-]*+[0-9]) (?=[0-9_-]*+[A-Za-z]) [A-Za-z0-9_-]{6,}+ (?!\w) )
      | (?P<number> [+(]?[0-9] (?: [\ ()./-]{0,2} [0-9] ){5,}+ )
    )""",
    re.VERBOSE,
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+|\d+")
_CONTEXT_CHARACTERS = 48


class Mention(NamedTuple):
    """A text span, as code point offsets, with the lexical patterns around it.

    `kind` is set when a rule recognises the span. `refuted` marks a span that looks like a card number or an IP
    address but fails validation. `instance` is a hash, so the raw value is never stored.
    """

    start: int
    end: int
    kind: str | None
    refuted: bool
    instance: int
    patterns: list[str]


def hash_identifier(value: str) -> int:
    """Hash an identifier, ignoring case and punctuation."""
    return (
        xxhash.xxh3_64_intdigest("".join(filter(str.isalnum, value.lower())).encode())
        >> 1
    )


def find_mentions(text: str) -> list[Mention]:
    """Return all rule matches in a text, valid or not, and the candidate identifiers that do not overlap them."""
    if not _CANDIDATE_CHARACTER.search(text):
        return []
    mentions, rule_mask = [], bytearray(len(text))
    for kind, start, end, is_valid in _rule_matches(text):
        patterns = _context_patterns(
            text, start, end, "address" if kind == "email" else "number"
        )
        instance = hash_identifier(text[start:end])
        mentions.append(
            Mention(
                start, end, kind if is_valid else None, not is_valid, instance, patterns
            )
        )
        rule_mask[start:end] = b"\1" * (end - start)
    for match in _IDENTIFIER.finditer(text):
        if rule_mask.find(1, *match.span()) < 0:
            patterns = _context_patterns(text, *match.span(), match.lastgroup)
            mentions.append(
                Mention(*match.span(), None, False, hash_identifier(match[0]), patterns)
            )
    return mentions


def _rule_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield `(kind, start, end, is_valid)` for the leftmost non-overlapping matches of each rule."""
    prev_end = 0
    for host in _MAIL_HOST.finditer(text):
        start = host.start()
        while start > prev_end and text[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < host.start():
            prev_end = host.end()
            yield "email", start, host.end(), True
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        yield "ip", *match.span(), all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        )
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19:
            yield "card", *match.span(), _passes_luhn(digits)
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span(), True


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _context_patterns(text: str, start: int, end: int, form: str) -> list[str]:
    """Return the patterns `word word <form>`, `word <form>` and `word <form> word`, using the available context words."""
    left_tokens = _tokenize_context(text[max(0, start - _CONTEXT_CHARACTERS) : start])
    right_tokens = _tokenize_context(text[end : end + _CONTEXT_CHARACTERS])
    placeholder = f"<{form}>"
    ngrams = (
        [*left_tokens[-2:], placeholder],
        [*left_tokens[-1:], placeholder],
        [*left_tokens[-1:], placeholder, *right_tokens[:1]],
    )
    return sorted({" ".join(ngram) for ngram in ngrams if len(ngram) > 1})


def _tokenize_context(context: str) -> list[str]:
    return [
        "#" if word.isdigit() else word
        for word in _CONTEXT_WORD.findall(context.lower())
    ]
