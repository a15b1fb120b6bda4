"""Synthetic training data for the span classifier, for users without their own annotations.

All values are randomly generated. PII and hard negatives share the same formats, so the trees must
also learn from checksums and context.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    API_KEY_PREFIXES,
    iban_remainder,
    passes_luhn,
)
from cartwake.workspace import distribute_package

# Character set sampled for each template placeholder.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
    "&": "0123456789abcdef",
}
_DATE_TEMPLATES = (
    "19##-0%-1#",
    "2#.0%.19##",
    "%/1#/19##",
    "1# March 200#",
    "June %, 19##",
    "200#-11-0%",
)
_HEX_TEMPLATES = ("&" * 20, "&" * 24, "&" * 32, "&" * 40, "&" * 64)
_CARD_TEMPLATES = (
    "4###.####.####.####",
    "5### #### #### ####",
    "4###-####-####-####",
    "5" + "#" * 15,
)
_IBAN_TEMPLATES = (
    "DE00 #### #### #### #### ##",
    "GB00^^^^##############",
    "NL00 ^^^^ #### #### ##",
)

# Formats that are identifiable as PII without context.
_UNAMBIGUOUS_TEMPLATES = {
    "mailbox": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~~(at)~~~~.org",
        "~~~~~~## at ~~~~~ dot net",
        "~~~~ dot ~~~~~~ at ~~~~ dot ~~~~~~~ dot org",
        "~~~~~~~ @ ~~~~~~.com",
        "~~~~{at}~~~~~~~~~{dot}de",
    ),
    "telephone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #######",
    ),
    "identity": ("%##-##-####",),
    "account": (*_CARD_TEMPLATES, *_IBAN_TEMPLATES),
    "device": (
        "&&:&&:&&:&&:&&:&&",
        "2001:db8:&&&&::&&&:&&&&",
        "2001:db8" + ":&&&&" * 6,
    ),
    "secret": (
        "AKIA" + "^" * 16,
        "AKIA^^^^%^^^^%^^^^^^",
        *(p + "*" * 30 for p in API_KEY_PREFIXES),
    ),
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "mailbox": ("~~~~~ at ~~~~~~~.com",),
    "telephone": ("%#########", "%## %## ####", "%##-####", "%## ### ###"),
    "identity": ("%########", "%## ## ####", "^########", "^^######^"),
    "birthday": _DATE_TEMPLATES,
    "secret": (*_HEX_TEMPLATES, "*" * 24 + "#", "#" + "*" * 40),
}
_PASSWORD_TEMPLATES = (
    "*****#**",
    "~~~~~~##!",
    "^~~~~~~####",
    "&&&&#&&&&&&&",
    "#" + "&" * 17,
)
_NON_PII_TEMPLATES = (
    *(
        "19##-20##",
        "% ### ###",
        "%#.###.###",
        "%.#######",
        "978-#-####-####-#",
        "%#.#.####.###",
    ),
    *(
        "1#:2#:3#",
        "## ## ## ##",
        "%# %## % ##",
        "20##/0%/1#",
        "20##-0%-1# 1#",
        "%##.## %#.##",
    ),
    *(
        "~~~~~~_~~~~~_~~~~~~~_v#",
        "~~~~~-~~~~~~-~~~#-~~~~~~~",
        "^" * 21,
        "^" * 27,
        "ab-cd-ef",
    ),
    *(
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "key: ~~~~~",
        "token = None",
        "password: ~~~~~~~~",
    ),
    *(
        "key=~~~~_~~~~",
        "secret: ^~~~~~",
        "~~~~~~ at ~~~~~.^~~~",
        *_CARD_TEMPLATES,
        "^^##^^^^########",
    ),
)
_ANNOTATED_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
)
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and PII ``spans``; about half contain no PII."""

    @F.arrow_udf(_ANNOTATED_SCHEMA)
    def generate_batch(row_ids: pa.Array) -> pa.Array:
        examples = [
            _generate_example(Random(f"{seed}:{row_id}"))
            for row_id in row_ids.to_pylist()
        ]
        return pa.array(
            examples, pa.struct([("text", pa.string()), ("spans", SPANS_ARROW_TYPE)])
        )

    distribute_package(spark)
    return (
        spark.range(count)
        .select(generate_batch("id").alias("example"))
        .select("example.*")
    )


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in template
    )


def _generate_filler(max_words: int, rng: Random) -> str:
    words = ("~" * rng.randint(2, 9) + " " for _ in range(rng.randint(0, max_words)))
    return _fill_template("".join(words), rng)


def _with_checksum(account: str) -> str:
    if account[0].isalpha():
        return f"{account[:2]}{98 - iban_remainder(account):02}{account[4:]}"
    candidates = (account[:-1] + digit for digit in string.digits)
    return next(
        card for card in candidates if passes_luhn("".join(filter(str.isdigit, card)))
    )


def _generate_context_prefix(kind: str, rng: Random) -> str:
    keyword = rng.choice(CONTEXT_KEYWORDS[kind].split())
    return keyword + rng.choice(
        (": ", " ", "=", ' = "', " is ", " no. ", " " + _generate_filler(2, rng))
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    draw = rng.random()
    templates = _UNAMBIGUOUS_TEMPLATES if draw < 0.3 else _AMBIGUOUS_TEMPLATES
    kind = rng.choice(list(templates))
    value = _fill_template(rng.choice(templates[kind]), rng)
    if draw < 0.3:
        prefix = rng.choice(("", "", _generate_context_prefix(kind, rng)))
        value = _with_checksum(value) if kind == "account" else value
    elif draw < 0.5:
        prefix = _generate_context_prefix(kind, rng)
    elif draw < 0.55:
        kind = "secret"
        value = _fill_template(rng.choice(_PASSWORD_TEMPLATES), rng)
        prefix = rng.choice(("password=", "pwd: ", 'token = "', "secret="))
    else:
        kind = None
        prefix = rng.choice(("", _generate_context_prefix("harmless", rng)))
        if draw > 0.75:
            value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
    left_context = _generate_filler(6, rng) + prefix
    text = (
        left_context
        + value
        + rng.choice((" ", ". ", ", ", '" ', "\n"))
        + _generate_filler(4, rng)
    )
    return text, (
        [(kind, len(left_context), len(left_context) + len(value))] if kind else []
    )
