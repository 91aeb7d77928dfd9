"""Synthetic sentences with labelled PII and hard negatives, for training when no annotated spans are available.

All values are randomly generated; none belongs to a real person or service.
"""

import random
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from segmill.llm.columns import create_literal_table

# Template placeholders: each expands to a random character from its alphabet, and "~" expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "§": "0123456789abcdef",
    "¤": string.ascii_uppercase + "234567",
    "¶": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


@dataclass(frozen=True)
class _TemplateFamily:
    """Templates that apply in any context (``anywhere``) or only after one of the ``cues`` (``announced``)."""

    anywhere: Sequence[str]
    cues: Sequence[str]
    announced: Sequence[str] = ()


_PII_TEMPLATES = (
    _TemplateFamily(
        [
            "~ [at] ~ [dot] com",
            "~.~(at)~(dot)org",
            "~## at ~ dot net",
            "~.## at ~# dot ~ dot com",
            "~[at]~.de",
        ],
        cues=["email ", "mail me: ", "contact ", "write to "],
        announced=["~ at ~.com"],
    ),
    _TemplateFamily(
        [
            "2001:db8:§§§§:§§§:§§§§:§§:§§§§:§§§§",
            "2001:db8::§§§§:§§§§:§§§",
            "fe80::§§§§:§§§§:§§§§:§§§§",
        ],
        cues=["ip ", "host ", "login from "],
    ),
    _TemplateFamily(
        [
            "(^##) ###-####",
            "^##-###-####",
            "^##.###.####",
            "^## ### ####",
            "1-^##-###-####",
            "(0##) #### ####",
        ],
        cues=["call ", "Tel: ", "phone number ", "fax "],
        announced=["^#########", "0## #######", "0# ## ## ## ##", "###-####"],
    ),
    _TemplateFamily(
        ["###-##-####"],
        cues=["SSN ", "social security no. ", "tax id: "],
        announced=["#########", "### ## ####"],
    ),
    _TemplateFamily(
        ["AKIA" + "¤" * 16, "AKIA" + "¶" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
        cues=["password=", "password: ", 'token = "', "api_key=", "secret: '", "pwd="],
        announced=["§" * 12, "§" * 20, "§" * 32, "§" * 40, "*" * 10, "*" * 24, "~##~!"],
    ),
)

# Hard negatives: values that match the candidate generators but are not PII.
_NON_PII_TEMPLATES = (
    _TemplateFamily(
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "19##-20##",
            "0#/1#/20##",
            "1#:##:##",
            "20## 20## 20##",
        ],
        ["date: ", "on "],
    ),
    _TemplateFamily(
        [
            "#####",
            "#######",
            "#########",
            "^#########",
            "####-####",
            "##-######",
            "978-#-###-#####-#",
        ],
        cues=["order ", "invoice no. ", "ISBN ", "part ", "serial: "],
        announced=["^##-###-####", "###-##-####"],
    ),
    _TemplateFamily(
        [
            "#" * 15,
            "#" * 16,
            "#" * 22,
            "####-" * 3 + "####",
            "#### " * 3 + "####",
            "#### " * 4 + "##",
            "¶¶" + "#" * 18,
        ],
        cues=["tracking: ", "ref "],
    ),
    _TemplateFamily(
        ["# ### ###", "##.###.###", "####.##", "### ### ###", "+#.##", "+## ###"],
        ["total ", "price: ", "$"],
    ),
    _TemplateFamily(
        ["#.##.^###.##", "1#.#.^####.#", "^##.9##.##.#", "9##.1##.##.###"],
        ["version ", "build "],
    ),
    _TemplateFamily(
        ["§" * 32, "§" * 40, "§§§§§§§§-§§§§-§§§§-§§§§-§§§§§§§§§§§§"],
        ["commit ", "sha1: ", "checksum=", "md5 "],
    ),
    _TemplateFamily(
        [
            "~~",
            "~~.",
            "¶" * 20,
            "¶" * 23,
            "¶" * 28,
            "~_~_~_~_~",
            "~¶~¶~¶~¶~",
            "~ at ~.~",
        ],
        ["note: ", 'mode = "'],
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans`` (``start``, ``end``). About half of the texts have no PII."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        is_pii = rng.random() < 0.5
        cue, value = _generate_example(rng, is_pii)
        prefix = _fill_template(rng, "~ " * rng.randrange(6)) + cue
        text = (
            prefix
            + value
            + _fill_template(rng, rng.choice(("", " ~ ~", " ~.", "\n~", ". ~", ", ~")))
        )
        rows.append(
            {
                "text": text,
                "spans": [{"start": len(prefix), "end": len(prefix + value)}] * is_pii,
            }
        )
    return create_literal_table(
        spark, rows, "text: string, spans: array<struct<start: int, end: int>>"
    )


def _generate_example(rng: random.Random, is_pii: bool) -> tuple[str, str]:
    """Return a random ``(cue, value)`` pair. The cue may be empty."""
    if is_pii and rng.random() < 0.15:
        value, cue = rng.choice(
            ((_generate_card_number(rng), "card "), (_generate_iban(rng), "IBAN "))
        )
        return rng.choice(("", cue)), value
    family = rng.choice(_PII_TEMPLATES if is_pii else _NON_PII_TEMPLATES)
    template = rng.choice([*family.anywhere, *family.announced])
    value = _fill_template(rng, template)
    digits = "".join(filter(str.isdigit, value))
    if (
        not is_pii
        and len(digits) >= 16
        and digits[15] == _luhn_check_digit(digits[:15])
    ):
        # Resample: this happens to be a valid card number, so it must not be labelled as non-PII.
        return _generate_example(rng, is_pii)
    return (
        rng.choice(family.cues)
        if template in family.announced or rng.random() < 0.4
        else ""
    ), value


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit for an odd-length digit string."""
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
    )


def _generate_card_number(rng: random.Random) -> str:
    digits = _fill_template(rng, "4" + "#" * 14)
    digits += _luhn_check_digit(digits)
    return rng.choice("./ ").join(
        digits[start : start + 4] for start in range(0, 16, 4)
    )


def _generate_iban(rng: random.Random) -> str:
    country, account = rng.choice(("DE", "ES", "AT")), _fill_template(
        rng, "#" * rng.choice((16, 18, 20))
    )
    check_digits = (
        98
        - int(account + "".join(str(int(letter, 36)) for letter in country) + "00") % 97
    )
    iban = f"{country}{check_digits:02}{account}"
    return rng.choice(("", " ")).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )
