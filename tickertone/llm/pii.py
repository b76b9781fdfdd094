"""PII detection and redaction using only native column expressions, with no Python UDFs or shuffles.

A regex finds candidate spans, a checksum or range check validates them, and nearby keywords raise or lower their
confidence scores. Offsets are zero-based code point indices with exclusive ends. The patterns never backtrack into a
run of characters, so long runs of letters or digits match in linear time without growing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tickertone.functions.arrays import bind_once

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

_SCAN_BLOCK_SIZE = 256
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of counts.

    Appending to a single array is quadratic, so blocks are scanned independently and then merged using their totals.
    """

    def scan(block: Column) -> Column:
        return aggregate(
            block,
            array(lit(0)),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: F.slice(
                scan(F.slice(values, start, _SCAN_BLOCK_SIZE)), 2, _SCAN_BLOCK_SIZE
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        carries = F.slice(
            scan(transform(blocks, lambda block: element_at(block, -1))),
            1,
            size(blocks),
        )
        return flatten(
            zip_with(
                blocks,
                carries,
                lambda block, c: transform(block, lambda x: combine(c, x)),
            )
        )

    return bind_once(bind_once(values, scan_blocks), merge_blocks)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(_extract_digits(match)), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def is_iban(match: Column) -> Column:
    """Check that the match has a valid IBAN length and ISO 7064 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the number must equal 1 modulo 97.
    """
    compact = replace(match, lit(" "))
    characters = split(concat(substr(compact, lit(5)), left(compact, lit(4))), "")
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        values, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
    return length(compact).between(15, 34) & (remainder == 1)


@dataclass(frozen=True)
class Recognizer:
    """Detection and scoring rules for one PII type.

    A validated match has the base score ``score``. Its context window extends ``CONTEXT_CHARACTERS`` on each side,
    stopping at an adjacent match of the same type. A ``supporting`` keyword in the window adds ``CONTEXT_BOOST``, and
    a ``doubting`` keyword subtracts ``CONTEXT_PENALTY``. As a prefilter, a text is only searched if it contains the
    substring ``needs``, or a digit when ``needs`` is None.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    doubting: str
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    needs: str | None = None


_CARD_KEYWORDS = (
    "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
)
_PHONE_KEYWORDS = "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono"
_SERIAL_KEYWORDS = "order|invoice|serial|tracking|isbn|sku"

# Countries whose printed IBAN ends in a full group of four, keyed by the number of groups after the check digits. The
# group count is the only way to distinguish the end of such an IBAN from a following uppercase word or amount.
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_PATTERNS = [
    "[A-Z0-9]{11,30}",
    *[
        f"(?<=(?:{countries})..)(?: [A-Z0-9]{{4}}){{{groups}}}"
        for groups, countries in _FULL_IBAN_GROUPS.items()
    ],
    "(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
]

# These recognizers have base scores high enough to meet MIN_SCORE regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email|mail|contact|write|courriel|correo",
        "example|sample|placeholder",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        "ip|ipv4|address|host|server|client",
        "version|release|build|section",
        lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
        lambda match: length(_extract_digits(match)).between(9, 15),
        needs="+",
    ),
)
# To meet MIN_SCORE, an IBAN only needs a valid checksum, a card number next to other digits (pan) must have no net
# context penalty, and the remaining types need a context boost.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(_IBAN_PATTERNS)})\b",
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
        _SERIAL_KEYWORDS,
        is_iban,
    ),
    Recognizer(
        "pan",
        r"[2-6](?:(?<=[0-9][ -].)[0-9]{14,15}\b|(?<!\w.)(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})(?=[ -][0-9]))",
        0.6,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
        is_card_number,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        "ssn|social security|taxpayer",
        _SERIAL_KEYWORDS,
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "localphone",
        r"(?=[(0-9])(?<![\w+-]|[0-9][ .])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
)
_SPANS_SCHEMA = "array<struct<start:int,priority:int,end:int,kind:string,score:double>>"


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, priority: int
) -> Column:
    """Return one recognizer's validated spans, deriving offsets from the cumulative lengths of matches and gaps."""

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        window_size = lit(CONTEXT_CHARACTERS)
        context = concat_ws(" ", right(before, window_size), left(after, window_size))
        boosted = context.rlike(rf"(?iU)\b(?:{recognizer.supporting})\b").cast("int")
        penalized = context.rlike(rf"(?iU)\b(?:{recognizer.doubting})\b").cast("int")
        score = F.round(
            least(
                lit(1.0),
                recognizer.score
                + CONTEXT_BOOST * boosted
                - CONTEXT_PENALTY * penalized,
            ),
            6,
        )
        span = struct(
            end - length(match), lit(priority), end, lit(recognizer.kind), score
        )
        return when(recognizer.confirm(match), span)

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]
        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        candidates = bind_once(
            _prefix_scan(offset_deltas, lambda acc, x: acc + x),
            lambda ends: transform(
                matches,
                lambda match, i: build_span(match, ends[i], gaps[i], gaps[i + 1]),
            ),
        )
        return when(size(matches) > 0, array_compact(candidates).cast(_SPANS_SCHEMA))

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return bind_once(
        struct(matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")),
        build_spans,
    )


def find_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans (``start``, ``end``, ``kind``, ``score``) that score at least ``min_score``.

    Spans are sorted by start offset, then by recognizer order. Matches of the same type are leftmost and
    non-overlapping, and a match that fails validation is dropped without a retry. Spans of different types may
    overlap. Null or empty text yields no spans.
    """

    def apply_recognizers(has_digit: Column) -> Column:
        span_arrays = [
            when(
                text.contains(rec.needs) if rec.needs else has_digit,
                _find_recognizer_spans(text, rec, priority),
            )
            for priority, rec in enumerate(recognizers)
        ]
        return flatten(array_compact(array(*span_arrays)))

    spans = F.filter(
        bind_once(text.rlike("[0-9]"), apply_recognizers),
        lambda span: span["score"] >= min_score,
    )
    return transform(sort_array(spans), lambda span: span.dropFields("priority"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its PII type, such as ``<EMAIL>``. Null text stays null.

    ``spans`` must be sorted by start offset. Overlapping spans are merged and take the type of the first.
    """

    def replace_spans(state: Column) -> Column:
        spans, max_ends = state["spans"], state["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so offset lookup is O(1). Prepend a byte-order mark because the decoder strips one.
            encoded_slice = substring(state["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), encoded_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            )
            return when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def apply_redaction(spans: Column) -> Column:
        max_ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
        state = struct(
            spans.alias("spans"),
            max_ends.alias("covered"),
            encode(text, "UTF-32").alias("wide"),
        )
        return when(size(spans) > 0, bind_once(state, replace_spans)).otherwise(text)

    return bind_once(spans, apply_redaction)


def with_pii_redaction(
    documents: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``pii_spans`` and ``redacted_text`` columns.

    All rows and other columns are preserved. Each result depends only on the row's text, so null ids, duplicate rows
    and empty input need no special handling. Null text has no spans and stays null.
    """
    text = col(text_column).cast("string")
    spans_df = documents.withColumn("pii_spans", find_spans(text, min_score))
    return spans_df.withColumn("redacted_text", redact(text, col("pii_spans")))


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, counts of the four base PII types, a hash of their spans, and the spans of all types."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_pii_redaction(documents).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )
