"""Detect and mask personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a checksum or range check validates them, and context words raise or
lower their scores. All processing is row-local, so there is no shuffle. The patterns only start at
valid match boundaries and don't backtrack over groups, so they run in linear time on long texts.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of characters searched for context words on each side of a span, and the resulting score adjustments.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25
# Words indicating that the number after them is not personal data.
NEGATIVE_CONTEXT_WORDS = "order|invoice|tracking|serial|isbn|sku|version|build"

DIGIT_PATTERN = "[0-9]"
IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _is_card(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn checksum."""
    digits = F.regexp_replace(match, "[^0-9]", "")

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end and A as 10, mod 97 must be 1."""
    rearranged = F.regexp_replace(
        F.replace(match, F.lit(" "), F.lit("")), "^(.{4})(.*)", "$2$1"
    )
    values = F.transform(
        F.split(rearranged, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return (F.length(rearranged) >= 15) & (
        F.aggregate(values, F.lit(0), update_remainder) == 1
    )


class Recogniser(NamedTuple):
    """Detection and scoring rules for one kind of personal data."""

    kind: str
    pattern: str
    # Cheap prefilter regex: a text that doesn't match it cannot match `pattern`.
    clue: str
    confirm: Callable[[Column], Column] | None
    score: float
    support_words: str


CARD_CONTEXT_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
)

# These four have base scores high enough to meet the default threshold even with the negative context penalty.
BASE_RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        confirm=None,
        score=0.9,
        support_words="e-?mail|mail|contact|courriel|correo",
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue=DIGIT_PATTERN,
        confirm=lambda match: match.rlike(
            rf"^(?>{IPV4_OCTET_PATTERN}\.){{3}}{IPV4_OCTET_PATTERN}\z"
        ),
        score=0.75,
        support_words="ip|host|server|client|address",
    ),
    Recogniser(
        kind="card",
        pattern="[0-9](?:[ -]?[0-9])++",
        clue=DIGIT_PATTERN,
        confirm=_is_card,
        score=0.8,
        support_words=CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=DIGIT_PATTERN,
        confirm=lambda match: F.length(F.regexp_replace(match, "[^0-9]", "")).between(
            9, 15
        ),
        score=0.75,
        support_words=PHONE_CONTEXT_WORDS,
    ),
)

EXTENDED_RECOGNISERS = (
    Recogniser(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?<! [A-Z]{1,4})\b",
        clue=DIGIT_PATTERN,
        confirm=_is_iban,
        score=0.8,
        support_words="iban|account|bank|konto|compte|cuenta",
    ),
    # The next two use strict formats to catch values that the looser base patterns merge with an adjacent number.
    Recogniser(
        kind="card_number",
        pattern="(?<![0-9])(?:[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
        clue=DIGIT_PATTERN,
        confirm=_is_card,
        score=0.6,
        support_words=CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="phone_number",
        pattern=r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        clue=DIGIT_PATTERN,
        confirm=None,
        score=0.6,
        support_words=PHONE_CONTEXT_WORDS,
    ),
    # The next two are prone to false positives, so they need a context word to meet the default threshold.
    Recogniser(
        kind="local_phone",
        pattern=r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        clue=DIGIT_PATTERN,
        confirm=None,
        score=0.35,
        support_words=PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="ssn",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        clue=DIGIT_PATTERN,
        confirm=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.35,
        support_words="ssn|social security|taxpayer",
    ),
    Recogniser(
        kind="access_key",
        pattern=r"\bA[KS]IA[A-Z0-9]{16}\b",
        clue="A[KS]IA",
        confirm=None,
        score=0.7,
        support_words="key|access|credentials?",
    ),
    Recogniser(
        kind="secret",
        pattern=r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?[^\s"']{8,}+["']?""",
        clue="[=:]",
        confirm=lambda match: match.rlike("[0-9=\"']"),
        score=0.7,
        support_words="user|username|login|auth|credentials?",
    ),
)

RECOGNISERS = BASE_RECOGNISERS + EXTENDED_RECOGNISERS
BASE_KINDS = [recogniser.kind for recogniser in BASE_RECOGNISERS]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix sum or maximum of an array of non-negative integers.

    Appending to an array copies it, which would make a single scan quadratic. Instead, about sqrt(n) blocks of
    sqrt(n) elements are scanned separately, and each is then combined with the total of the preceding blocks.
    """

    def scan(block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(F.lit(0)),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def scan_blocks(array: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(array))).cast("int")
        return F.transform(
            F.sequence(F.lit(0), block_size),
            lambda i: scan(F.slice(array, i * block_size + 1, block_size)),
        )

    def apply_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 1, F.size(block) - 1), lambda value: combine(offset, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), apply_offset)
        )

    return _evaluate_once(_evaluate_once(values, scan_blocks), merge_blocks)


def _score_matches(text: Column, recogniser: Recogniser) -> Column:
    """Return each match's gap from the previous match, its length, and its score (null if validation fails)."""

    def score_all(extracted: Column) -> Column:
        def score_match(match: Column, index: Column) -> Column:
            gap = extracted["gaps"][index]
            context_size = F.lit(CONTEXT_CHARS)
            before = F.right(gap, context_size)
            after = F.left(extracted["gaps"][index + 1], context_size)
            boosted = F.concat_ws(" ", before, after).rlike(
                rf"(?iU)\b(?:{recogniser.support_words})\b"
            )
            penalised = before.rlike(rf"(?iU)\b(?:{NEGATIVE_CONTEXT_WORDS})\b")
            score = (
                recogniser.score
                + CONTEXT_BONUS * boosted.cast("int")
                - NEGATIVE_CONTEXT_PENALTY * penalised.cast("int")
            )
            is_valid = recogniser.confirm(match) if recogniser.confirm else F.lit(True)
            return F.struct(
                F.length(gap).alias("gap"),
                F.length(match).alias("length"),
                F.when(is_valid, F.round(F.least(score, F.lit(1.0)), 2)).alias("score"),
            )

        return F.transform(extracted["matches"], score_match)

    extracted = F.struct(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0).alias("matches"),
        F.split(text, recogniser.pattern).alias("gaps"),
    )
    return F.when(text.rlike(recogniser.clue), _evaluate_once(extracted, score_all))


def _find_sorted_spans(text: Column, min_score: float) -> Column:
    """Return the spans scoring at least `min_score`, sorted by start and then by descending length.

    Each span's `reach` field is the maximum end offset of the spans before it.
    """

    def matches_to_spans(matches: Column, rank: Column) -> Column:
        def build_span(match: Column, previous_end: Column) -> Column:
            start = previous_end + match["gap"]
            return F.struct(
                start.alias("start"),
                (-match["length"]).alias("shortness"),
                rank.alias("rank"),
                F.lit([recogniser.kind for recogniser in RECOGNISERS])[rank].alias(
                    "kind"
                ),
                (start + match["length"]).alias("end"),
                match["score"].alias("score"),
            )

        previous_ends = _exclusive_scan(
            F.transform(matches, lambda match: match["gap"] + match["length"]), add
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, previous_ends, build_span)
        )

    def add_previous_max_end(spans: Column) -> Column:
        previous_max_ends = _exclusive_scan(spans["end"], F.greatest)
        return F.zip_with(
            spans,
            previous_max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    by_kind = F.transform(
        F.array(*(_score_matches(text, recogniser) for recogniser in RECOGNISERS)),
        matches_to_spans,
    )
    accepted_spans = F.filter(
        F.flatten(F.array_compact(by_kind)), lambda span: span["score"] >= min_score
    )
    return _evaluate_once(F.sort_array(accepted_spans), add_previous_max_end)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace a `spans` column with the (kind, start, end, score) of all personal data in the text.

    Offsets are zero-based code points, and the end is exclusive. Spans are ordered by kind, as in
    `RECOGNISERS`, and then by start. Within a kind, matches are leftmost and non-overlapping, and a
    match that fails validation is dropped without retrying its substrings. Different kinds may
    overlap, but a span from `EXTENDED_RECOGNISERS` is dropped if another span contains it.

    Null or empty texts have no spans, and long texts are not truncated. All rows and other columns are
    preserved, and empty input gives empty output.
    """
    spans = F.filter(
        _find_sorted_spans(F.col("text"), min_score),
        lambda span: span["kind"].isin(BASE_KINDS) | (span["end"] > span["reach"]),
    )
    # The sort is stable, so spans of the same kind stay in text order.
    by_kind = F.array_sort(spans, lambda left, right: left["rank"] - right["rank"])
    fields = ("kind", "start", "end", "score")
    return docs.withColumn(
        "spans",
        F.transform(
            by_kind, lambda span: F.struct(*(span[name].alias(name) for name in fields))
        ),
    )


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans merge into one placeholder named after the first. Texts without personal data, including null
    or empty ones, are unchanged. All rows and other columns are preserved, and empty input gives empty output.
    """
    text = F.col("text")

    def mask_spans(spans: Column) -> Column:
        # A character array seeks to an offset in constant time, whereas a UTF-8 substring has to scan to it.
        def build_masked_text(characters: Column) -> Column:
            def build_segment(span: Column) -> Column:
                prefix = F.array_join(
                    F.slice(
                        characters, span["reach"] + 1, span["start"] - span["reach"]
                    ),
                    "",
                )
                masked = F.concat(prefix, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
                return F.when(span["start"] >= span["reach"], masked)

            return F.array_join(F.transform(spans, build_segment), "")

        suffix = F.substr(text, F.array_max(spans["end"]) + 1)
        return F.when(
            F.size(spans) > 0,
            F.concat(_evaluate_once(F.split(text, ""), build_masked_text), suffix),
        ).otherwise(text)

    return docs.withColumn(
        "text", _evaluate_once(_find_sorted_spans(text, min_score), mask_spans)
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's span count per base kind, a SHA-256 digest of those spans, and a list of all spans."""

    def serialise_spans(spans: Column) -> Column:
        items = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(items, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(
        spark.read.parquet(f"{source_dir}/documents.parquet")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialise_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )
