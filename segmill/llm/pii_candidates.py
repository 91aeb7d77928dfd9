"""Candidate PII span generation, with format and context feature extraction."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmill.llm.columns import eval_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[(<]at[\])>] ?| at | @ )"
_DOT = r"(?: ?[\[(<]dot[\])>] ?| dot |\.)"

# Keywords that typically precede each kind of PII, and keywords that typically precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "e?-?mail|contact|write|reach",
    "ip": "ip|ipv6|host|address|from|server",
    "card": "card|visa|mastercard|amex|credit",
    "phone": "tel|phone|call|mobile|cell|fax|text|dial",
    "ssn": "ssn|social security|tax id",
    "iban": "iban|account|transfer",
    "secret": r"password|passwd|pwd|\w*(?:secret|token|key)|bearer",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|version|serial|part|ref|tracking|commit|sha\\d*|md5|checksum|total|price|date|page"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    Matches that pass ``certain`` skip the model. Every match contains a match of ``trigger``, a cheaper prefilter.
    """

    kind: str
    pattern: str
    trigger: str
    certain: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 14 to 19 digits and a valid Luhn checksum."""

    def validate_digits(digits: Column) -> Column:
        def add_digit(total: Column, position: Column) -> Column:
            weighted = F.substring(digits, -position, F.lit(1)).cast("int") * (
                2 - position % 2
            )
            return total + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        passes_luhn = (
            F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
            % 10
            == 0
        )
        return F.when(F.length(digits).between(14, 19), passes_luhn).otherwise(False)

    return eval_once(_extract_digits(value), validate_digits)


def _is_iban(value: Column) -> Column:
    """Check whether the value is a well-formed IBAN with a valid mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.split(
        F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1"), ""
    )
    well_formed = value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,40}$")
    return F.when(
        well_formed, F.aggregate(rotated, F.lit(0), update_remainder) == 1
    ).otherwise(False)


# Quantifiers are possessive and matches only begin at the start of a run, so long runs take linear time and no stack.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){13,}+", "[0-9]", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{1,63}}+){{1,4}}",
        r"(?i)[ \[(<](?:at[\])>]|dot[ \])>]|@|at [\w-]++\.\w)",
    ),
    CandidateGenerator(
        "ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])", r":\w"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ ./-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        "[0-9]",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{1,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![.-]?\w)",
        "[0-9]",
    ),
    CandidateGenerator(
        "ssn", r"(?<![\w.-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![.-]?\w)", "[0-9]"
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b", "[0-9]"
    ),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"'=:/][^\s"']{5,}+""", "[=:]"),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?![A-Za-z][a-z-]*+(?![\w-]))[\w-]++",
        "[0-9_]|[A-Z](?<=[\\w-].)",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text. Spans may overlap.

    Fields: ``start`` and ``end`` in code points, ``kind``, ``certain`` and ``features`` (null if ``certain``).
    """

    def add_features(span: Column) -> Column:
        features = F.when(
            ~span["certain"],
            _candidate_features(
                span["kind"], span["value"], span["before"], span["after"]
            ),
        )
        fields = (
            span[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return F.struct(*fields, features.alias("features"))

    by_trigger: dict[str, list[Column]] = {}
    for generator in CANDIDATE_GENERATORS:
        by_trigger.setdefault(generator.trigger, []).append(
            _find_matches(text, generator)
        )
    spans = (
        F.when(text.rlike(trigger), F.concat(*matches)).otherwise(F.array())
        for trigger, matches in by_trigger.items()
    )
    return F.transform(F.concat(*spans), add_features)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches, deriving offsets from the lengths of the matches and the gaps between them."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(generator.kind).alias("kind"),
                (
                    generator.certain(values[i]) if generator.certain else F.lit(False)
                ).alias("certain"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda left, right: left + right), build_span
        )

    matches_and_gaps = F.array(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0),
        F.split(text, generator.pattern),
    )
    return eval_once(matches_and_gaps, lambda pair: locate_matches(pair[0], pair[1]))


def _candidate_features(
    kind: Column, value: Column, before: Column, after: Column
) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{keywords})\b")

    format_features = (
        *(kind == name for name in PII_KINDS),
        F.length(value),
        count_matches("[0-9]"),
        count_matches("[0-9]+"),
        count_matches("[0-9]") / F.length(value),
        count_matches("[A-Z]") / F.length(value),
        count_matches("[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"),
        count_matches(r"\."),
        count_matches(":"),
        _is_card_number(value) | _is_iban(value),
        value.rlike(r"[\[(<]"),
        value.rlike(r"^(?:1[ .-])?\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        value.rlike(r"^(?:19|20)[0-9]{2}[ ./-]|[./-](?:19|20)[0-9]{2}$"),
        value.rlike(r"(?i)\W(?:com|org|net|edu|gov|io|co|uk|info)$"),
        value.rlike(
            r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[pousr]_|[sp]k[-_]|xox[abp]-|AIza|eyJ)"
        ),
    )
    context_features = (
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in _CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike("[$€£#] ?$")
        | after.rlike(r"(?i)^ ?(?:[%€]|(?:usd|eur|km|kg|ms|bytes|people)\b)"),
    )
    return F.array(
        *(feature.cast("double") for feature in (*format_features, *context_features))
    )
