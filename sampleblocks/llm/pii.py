"""PII detection and masking.

Each recogniser matches candidate spans with a regular expression, filters them with a validator, and adjusts their
scores based on context words. All patterns run in linear time, even on adversarial input.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sampleblocks.llm.arrays import decode_strings
from sampleblocks.llm.columns import text_as_bytes, with_arrow_columns

MIN_SCORE = 0.5

_SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_CHARS = 40
_CUE_BONUS = 0.35
_DOUBT_PENALTY = 0.25
# Negative context words, which suggest that a nearby number is not PII.
_DOUBTS = frozenset(
    "dummy invoice isbn order placeholder sample serial sku tracking version".split()
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """Detection rule for one kind of PII.

    ``hint`` is a cheap RE2 pattern used to prefilter texts. ``pattern`` then matches leftmost, non-overlapping
    candidates. Those that pass ``validate`` get the base ``score``, which is boosted if any word in ``cues`` appears
    nearby. If ``certain`` is set, spans are reported regardless of their score.
    """

    kind: str
    hint: str
    pattern: str
    validate: Callable[[str], bool]
    score: float
    cues: str
    certain: bool = False

    def find(self, text: str, min_score: float) -> Iterator[Span]:
        """Yield the validated spans in ``text``, from left to right."""
        for match in regex.finditer(self.pattern, text):
            if self.validate(match[0]):
                start, end = match.span()
                context = f"{text[max(0, start - _CONTEXT_CHARS) : start]} {text[end : end + _CONTEXT_CHARS]}"
                words = set(re.findall(r"[^\W\d_]+", context.lower()))
                has_cue = not words.isdisjoint(self.cues.split())
                has_negative_cue = not words.isdisjoint(_DOUBTS)
                score = round(
                    min(
                        1.0,
                        max(
                            0.0,
                            self.score
                            + _CUE_BONUS * has_cue
                            - _DOUBT_PENALTY * has_negative_cue,
                        ),
                    ),
                    4,
                )
                if self.certain or score >= min_score:
                    yield Span(self.kind, start, end, score)


def _digits(span: str) -> str:
    return re.sub("[^0-9]+", "", span)


def is_card_number(span: str) -> bool:
    """Return whether the span has 13 to 19 digits that pass the Luhn check."""
    digits = _digits(span)[::-1]
    weighted = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(weighted) % 10 == 0


def is_iban(span: str) -> bool:
    """Return whether the account number passes the ISO 13616 mod-97 check."""
    compact = span.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


def _is_phone_number(span: str) -> bool:
    return 9 <= len(_digits(span)) <= 15


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(span: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(span, (3, 7, 1) * 3)) % 10 == 0
    )


def _looks_random(span: str) -> bool:
    return len(set(span)) >= 6 and not (span.isalpha() and span[1:].islower())


# IBAN lengths for the countries that use IBANs most. Other countries fall back to a generic pattern.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
}
_IBAN_FORMS = [
    *(
        rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
]

# A leftmost match starts at the beginning of a character run or at the end of the previous match (\G). Anchoring
# there stops the regex engine from retrying at every later position in a long run.
RECOGNISERS = (
    Recogniser(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        validate=bool,
        score=0.8,
        cues="contact correo courriel email mail write",
        certain=True,
    ),
    Recogniser(
        kind="ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        validate=_is_ipv4,
        score=0.6,
        cues="address client host ip login server",
        certain=True,
    ),
    Recogniser(
        kind="card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        validate=is_card_number,
        score=0.7,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        certain=True,
    ),
    Recogniser(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        validate=_is_phone_number,
        score=0.6,
        cues="call fax mobile phone tel telefon teléfono téléphone",
        certain=True,
    ),
    Recogniser(
        kind="iban",
        hint="[0-9]",
        pattern=rf"\b(?:{'|'.join(_IBAN_FORMS)})\b",
        validate=is_iban,
        score=0.8,
        cues="account bank compte cuenta iban konto transfer",
    ),
    # Catch card and phone numbers adjacent to other digits, where the two greedy patterns above fail validation.
    Recogniser(
        kind="adjoining_card",
        hint="[0-9]",
        pattern=r"(?<![0-9])(?:[3-6][0-9]{14,15}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        validate=is_card_number,
        score=0.6,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    Recogniser(
        kind="national_phone",
        hint="[0-9]",
        pattern=r"(?<![\w-])(?:\+1 )?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}(?![\w-])",
        validate=_is_phone_number,
        score=0.5,
        cues="call fax mobile phone tel",
    ),
    Recogniser(
        kind="ipv6",
        hint=":",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        validate=_is_ipv6,
        score=0.6,
        cues="address client host ip login server",
    ),
    Recogniser(
        kind="ssn",
        hint="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        validate=_is_social_security_number,
        score=0.5,
        cues="security social ssn taxpayer",
    ),
    Recogniser(
        kind="routing_number",
        hint="[0-9]",
        pattern=r"\b[0-9]{9}\b",
        validate=_is_routing_number,
        score=0.2,
        cues="aba bank routing wire",
    ),
)

# Credentials are not PII but are often masked with it. Pass ``RECOGNISERS + CREDENTIALS`` to include them.
CREDENTIALS = (
    Recogniser(
        kind="access_key",
        hint="AKIA|ASIA|gh[opsu]_",
        pattern=r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})\b",
        validate=_looks_random,
        score=0.8,
        cues="access credentials key secret",
    ),
    Recogniser(
        kind="password",
        hint="[=:]",
        pattern=r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\K[^\s"',;]{8,}+""",
        validate=_looks_random,
        score=0.4,
        cues="apikey key passwd password secret token",
    ),
)


def find_spans(
    texts: pa.Array, recognisers: Sequence[Recogniser], min_score: float
) -> list[list[Span]]:
    """Return the spans in each text, ordered by recogniser and then by start offset.

    A span fully covered by spans from earlier recognisers is dropped as redundant, unless its recogniser is
    ``certain``.
    """
    strings = decode_strings(texts)
    spans_by_row = [[] for _ in range(len(texts))]
    hints = {recogniser.hint for recogniser in recognisers}
    rows_by_hint = {
        hint: pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_pylist()
        for hint in hints
    }
    covered = {
        row: bytearray(len(strings[row])) for row in set().union(*rows_by_hint.values())
    }
    for recogniser in recognisers:
        for row in rows_by_hint[recogniser.hint]:
            for span in recogniser.find(strings[row], min_score):
                if recogniser.certain or 0 in covered[row][span.start : span.end]:
                    covered[row][span.start : span.end] = b"\1" * (
                        span.end - span.start
                    )
                    spans_by_row[row].append(span)
    return spans_by_row


def _masked(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``pii`` column with the kind, start, end and score of each span, ordered as in :func:`find_spans`.

    Spans of different kinds may overlap. Null or empty texts have no spans, and duplicate rows are each annotated.
    """
    spans_type = to_arrow_type(DataType.fromDDL(_SPANS))

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(find_spans(texts, recognisers, min_score), spans_type)]

    return with_arrow_columns(
        docs, f"pii {_SPANS}", detect_batch, text_as_bytes(text_col)
    )


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``masked_text`` column in which each span is replaced by a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag.
    """

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(
                    _masked,
                    decode_strings(texts),
                    find_spans(texts, recognisers, min_score),
                ),
                pa.string(),
            )
        ]

    return with_arrow_columns(
        docs, "masked_text string", mask_batch, text_as_bytes(text_col)
    )
