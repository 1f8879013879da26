"""Transducers that deobfuscate email addresses and numbers while tracking offsets into the original text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

# (start offset, end offset, replacement text)
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]

# Maps Cyrillic, Greek and punctuation homoglyphs to their ASCII equivalents.
HOMOGLYPHS = {
    **dict(zip("асԁеһіјкӏморԛѕԝху", "acdehijklmopqswxy")),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αεικορτυνχ", "aeikoptuvx")),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ")),
    **dict(zip("−。｡", "-..")),
}
# Replacements by Unicode category: format characters, combining and enclosing marks, and dashes.
CATEGORY_REPLACEMENTS = {"Cf": "", "Mn": "", "Me": "", "Pd": "-"}
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
REPEAT_COUNTS = {"double": 2, "triple": 3}
# Two-digit numbers written as a single English word.
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
UNITS = DIGIT_NAMES[0].split()[1:]
WORD_TO_NUMBER = dict(zip(UNITS + TEENS + TENS, [*range(1, 20), *range(20, 100, 10)]))
# Letters that resemble digits, and spelled-out symbols used in addresses and numbers.
LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")
WORD_TO_SIGN = {"underscore": "_", "dash": "-", "hyphen": "-"}
DIGIT_WORD = f"(?:{'|'.join(WORD_TO_DIGIT)})"
NUMBER_WORD = f"(?:{'|'.join([*WORD_TO_DIGIT, *TEENS, *TENS])})"

OPEN, CLOSE = r"[\[({<] ?", r" ?[\])}>]"
OPTIONAL_WHITESPACE = r"[ \t\n]{0,3}"
MARKED_AT = f"{OPEN}(?:at|@|arroba){CLOSE}|_at_| at[ -]sign "
MARKED_DOT = rf"{OPEN}(?:dot|\.|punkt|point|punto){CLOSE}|_dot_|-dot-"
OBFUSCATED_DOT = (
    rf"(?:{OPTIONAL_WHITESPACE}(?:{MARKED_DOT}){OPTIONAL_WHITESPACE}| dot | \. )"
)
# Matches any character except ASCII and accented Latin-1 letters, which are not treated as obfuscation.
UNUSUAL_CHAR = r"[^\x00-\x7F\xC0-\xFF]"
# RE2-compatible prefilter: a text with no match contains no address or number, plain or obfuscated.
PREFILTER_PATTERN = (
    f"{UNUSUAL_CHAR}|[0-9@]|&(?:#|commat;|period;)|(?i:{MARKED_AT}|{OBFUSCATED_DOT}|[ -]at[ -][a-z-]+[.][a-z-]"
    rf"|\b{NUMBER_WORD}[ ,.()-]+(?:{NUMBER_WORD}|hundred|{'|'.join(REPEAT_COUNTS)})\b| (?:{'|'.join(WORD_TO_SIGN)}) )"
)

_UNUSUAL_CHAR = re.compile(UNUSUAL_CHAR)
_ESCAPE = re.compile(
    "&(?:#[0-9]{2,7}|#[xX][0-9a-fA-F]{2,6}|commat|period);|%(?:40|2[BEbe])"
)
_SPACED_OUT = re.compile(r"(?<!\S)\w(?: [\w.@+-](?!\w)){6,}+")
_AT = re.compile(
    f"(?P<marked>{OPTIONAL_WHITESPACE}(?:{MARKED_AT}){OPTIONAL_WHITESPACE}| ?@ )| at |-at-| @",
    re.IGNORECASE,
)
_DOMAIN = re.compile(
    rf"(?:[a-z0-9-]{{1,63}}?(?:({OBFUSCATED_DOT})|\.)){{1,8}}[a-z]{{2,24}}(?![^\W_]|@)",
    re.IGNORECASE,
)
_MAILBOX = re.compile(r"[a-z](?:[._+][a-z0-9]+|[0-9]+)\Z", re.IGNORECASE)
_DOT = re.compile(f"(?<=[a-z0-9]){OBFUSCATED_DOT}(?=[a-z0-9])", re.IGNORECASE)
_SIGN = re.compile(
    f" (?<=[a-z0-9] )({'|'.join(WORD_TO_SIGN)}) (?=[a-z0-9])", re.IGNORECASE | re.ASCII
)
_UNIT = f"(?:{'|'.join(UNITS)})"
_TWO_DIGIT_WORDS = rf"(?:{'|'.join(TEENS)}|(?:{'|'.join(TENS)})(?:[ -]{_UNIT}\b)?)"
_COMPOUND = re.compile(
    rf"\b(?:{_UNIT} hundred(?:(?: and)? (?:{_TWO_DIGIT_WORDS}|{_UNIT}))?|{_TWO_DIGIT_WORDS})\b",
    re.IGNORECASE | re.ASCII,
)
_SPELLED = f"(?:(?:{'|'.join(REPEAT_COUNTS)}) )?{DIGIT_WORD}" + r"(?![^\W\d])"
_SPELLED_RUN = re.compile(
    rf"(?<![^\W\d]){_SPELLED}(?:(?:, | - |[ -]){_SPELLED})*+", re.IGNORECASE
)
_NUMBER_BEFORE = re.compile(
    rf"(?:[0-9+]|\b{DIGIT_WORD})[ ().-]{{0,3}}\Z", re.IGNORECASE
)
_NUMBER_AFTER = re.compile(f"[ ().-]{{0,3}}(?:[0-9]|{_SPELLED})", re.IGNORECASE)
_PLUS = re.compile(rf"(?:\bplus|\+) (?=[0-9]{{1,3}}[ (-]|{_SPELLED})", re.IGNORECASE)
_DIGITS_WITH_HOMOGLYPHS = re.compile(r"(?<!\w)[OoIl]*+[0-9][0-9OoIl]*+(?!\w)")
_CARD_GROUPS = re.compile(
    r"(?<![0-9])[0-9]{4}([._/*]| - | {2,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)
_EMAIL_CANDIDATE = re.compile(r"(?<!\S)[^\s@]*+@\S++")


def decode_escapes(text: str) -> Iterator[Edit]:
    """Decode HTML entities and URL escapes such as `&#64;` and `%40`."""
    for match in _ESCAPE.finditer(text):
        yield *match.span(), (
            chr(int(match[0][1:], 16))
            if match[0].startswith("%")
            else html.unescape(match[0])
        )


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Convert full-width and styled characters, homoglyphs and Unicode digits to ASCII.

    Also removes invisible characters and combining marks, such as strikethroughs and enclosing boxes.
    """
    replacements = {
        char: folded
        for char in set(_UNUSUAL_CHAR.findall(text))
        if (folded := _to_ascii(char)) is not None
    }
    if replacements:
        for match in _UNUSUAL_CHAR.finditer(text):
            if match[0] in replacements:
                yield match.start(), match.end(), replacements[match[0]]


def close_up_characters(text: str) -> Iterator[Edit]:
    """Remove the spaces from an address written as space-separated characters."""
    for match in _SPACED_OUT.finditer(text):
        if "." in match[0]:
            yield from (
                (position, position + 1, "")
                for position in range(match.start() + 1, match.end(), 2)
            )


def restore_at_signs(text: str) -> Iterator[Edit]:
    """Replace `[at]` and its variants with `@` when followed by a domain.

    A bare "at" ("look at example.com") or a handle ("follow @example.com") is ambiguous. These are replaced
    only when uppercase, followed by a domain with an obfuscated dot, or preceded by a likely email local part.
    """
    for match in _AT.finditer(text):
        start, end = match.span()
        if domain := _DOMAIN.match(text, end):
            is_uppercase_marker = match[0].isupper() and not domain[0].isupper()
            if (
                match["marked"]
                or domain[1]
                or is_uppercase_marker
                or _MAILBOX.search(text, max(start - 64, 0), start)
            ):
                yield start, end, "@"


def restore_dots(text: str) -> Iterator[Edit]:
    """Replace `dot`, `(dot)` and their variants with `.` between alphanumeric characters."""
    return ((*match.span(), ".") for match in _DOT.finditer(text))


def restore_signs(text: str) -> Iterator[Edit]:
    """Replace `underscore`, `dash` and `hyphen` with their symbols between alphanumeric characters."""
    return (
        (*match.span(), WORD_TO_SIGN[match[1].lower()])
        for match in _SIGN.finditer(text)
    )


def restore_numbers(text: str) -> Iterator[Edit]:
    """Convert spelled-out English numbers from 10 to 999 to digits."""
    for match in _COMPOUND.finditer(text):
        value = 0
        for word in re.findall("[a-z]+", match[0].lower()):
            value = (
                value * 100
                if word == "hundred"
                else value + WORD_TO_NUMBER.get(word, 0)
            )
        yield *match.span(), str(value)


def restore_plus_signs(text: str) -> Iterator[Edit]:
    """Replace `plus` with `+` before a country code."""
    return ((*match.span(), "+") for match in _PLUS.finditer(text))


def restore_digits(text: str) -> Iterator[Edit]:
    """Convert digit words to digits, skipping single words that are not part of a number ("one 16-digit card")."""
    for match in _SPELLED_RUN.finditer(text):
        start, end = match.span()
        digits, repeat_count = [], 1
        for word in re.findall(r"\w+", match[0].lower()):
            digits.append(WORD_TO_DIGIT.get(word, "") * repeat_count)
            repeat_count = REPEAT_COUNTS.get(word, 1)
        before = _NUMBER_BEFORE.search(text, max(start - 12, 0), start)
        after = _NUMBER_AFTER.match(text, end)
        is_attached = (before and " " not in before[0]) or (
            after and " " not in after[0]
        )
        if len(digits) > 1 or is_attached or (before and after):
            yield start, end, "".join(digits)


def fold_digit_letters(text: str) -> Iterator[Edit]:
    """Replace O/o with 0 and I/l with 1 in tokens that otherwise consist of digits."""
    for match in _DIGITS_WITH_HOMOGLYPHS.finditer(text):
        if not match[0].isdigit():
            yield *match.span(), match[0].translate(LETTER_TO_DIGIT)


def join_card_groups(text: str) -> Iterator[Edit]:
    """Remove non-standard separators from card numbers written as four groups of four digits."""
    return (
        (*match.span(), match[0].replace(match[1], ""))
        for match in _CARD_GROUPS.finditer(text)
    )


def fold_accents(text: str) -> Iterator[Edit]:
    """Strip accents from tokens containing `@` so that email matches are not truncated."""
    for match in _EMAIL_CANDIDATE.finditer(text) if "@" in text else ():
        for position, char in enumerate(match[0], match.start()):
            if (
                not char.isascii()
                and (base := unicodedata.normalize("NFD", char)[0]).isascii()
            ):
                yield position, position + 1, base


TRANSDUCERS = (
    decode_escapes,
    fold_homoglyphs,
    close_up_characters,
    restore_signs,
    restore_at_signs,
    restore_dots,
    restore_numbers,
    restore_plus_signs,
    restore_digits,
    fold_digit_letters,
    join_card_groups,
    fold_accents,
)


@dataclass(frozen=True)
class NormalisedText:
    """Normalised `text` with offset mappings. For each transducer that changed it, `alignments` lists
    the (output start, output end, source start, source end) of every replacement."""

    text: str
    alignments: list[list[tuple[int, int, int, int]]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span [`start`, `end`) back to offsets in the original text."""
        for alignment in reversed(self.alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end


def normalise(
    text: str, transducers: tuple[Transducer, ...] = TRANSDUCERS
) -> NormalisedText:
    """Apply `transducers` to `text` in order, recording the alignments."""
    alignments = []
    for transducer in transducers:
        pieces = []
        alignment = []
        source_offset = 0
        output_offset = 0
        for start, end, replacement in transducer(text):
            pieces += [text[source_offset:start], replacement]
            output_offset += start - source_offset + len(replacement)
            alignment.append(
                (output_offset - len(replacement), output_offset, start, end)
            )
            source_offset = end
        if alignment:
            text = "".join(pieces) + text[source_offset:]
            alignments.append(alignment)
    return NormalisedText(text, alignments)


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the source span that produced the output character at `position`."""
    index = bisect_right(alignment, position, key=lambda edit: edit[0])
    _, end, source_start, source_end = alignment[index - 1] if index else (0, 0, 0, 0)
    source_position = source_end + position - end
    return (
        (source_start, source_end)
        if position < end
        else (source_position, source_position + 1)
    )


def _to_ascii(char: str) -> str | None:
    category = unicodedata.category(char)
    if category == "Nd":
        return str(unicodedata.decimal(char))
    folded = CATEGORY_REPLACEMENTS.get(
        category, HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
    )
    return folded if folded.isascii() else None
