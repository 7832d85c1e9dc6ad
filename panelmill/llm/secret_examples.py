"""Synthetic labelled findings to bootstrap the secret classifier until a team has triaged its own findings.

All values are generated from the public formats of credentials and of common false positives. None is a real secret.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
)

from panelmill.llm.columns import create_literal_df
from panelmill.llm.secret_scan import DICTIONARY

HEX, DIGITS = "0123456789abcdef", string.digits
BASE36 = string.ascii_uppercase + DIGITS
BASE62 = string.ascii_letters + DIGITS
SYLLABLES = [
    onset + vowel + coda
    for onset in ("", "b", "ch", "d", "l", "m", "qu", "r", "sch", "st", "th")
    for vowel in ("a", "e", "i", "o", "ou")
    for coda in ("", "n", "nd", "r")
]

# Context strings that can precede a value.
PROSE_PREFIXES = [
    "",
    "and then the ",
    "as it was said. ",
    "que la ",
    "und der ",
    "see\n",
]
ASSIGNMENT_PREFIXES = [
    "password=",
    'token = "',
    "api_key: ",
    'SECRET_KEY="',
    '"client_secret": "',
    "Authorization: Bearer ",
]
PASSWORD_PREFIXES = [
    "password: ",
    "DB_PASSWORD=",
    'password = "',
    "passphrase: '",
    '"pwd": "',
]
LOGIN_URL_PREFIXES = ["postgres://app:", "https://deploy:"]
CHECKSUM_PREFIXES = [
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5=",
    'ETag: "',
    "request id ",
    "uuid: ",
    "integrity sha512 ",
]
PATHS = [
    None,
    "crawl",
    "config/prod.yaml",
    ".env",
    "src/app.py",
    "docs/setup.md",
    "tests/test_api.py",
    "yarn.lock",
]


class FindingTemplate(NamedTuple):
    """Template for synthetic findings. A value is one of `layouts` with each `?` replaced by one of `pieces`."""

    is_secret: bool
    layouts: Sequence[str]
    pieces: Sequence[str]
    befores: Sequence[str]
    afters: Sequence[str] = ("", " and so on", '"\n', '", "user": "ops"', ". The")
    paths: Sequence[str | None] = PATHS


def _make_layouts(*lengths: int, prefix: str = "") -> list[str]:
    return [prefix + "?" * length for length in lengths]


_PROVIDER_KEYS = [
    *_make_layouts(36, prefix="ghp_"),
    *_make_layouts(35, prefix="AIza"),
    *_make_layouts(24, prefix="sk_live_"),
]
_SIGNING_SECRETS = [
    "eyJ" + ".".join(_make_layouts(20, 60, 43)),
    f"-----BEGIN PRIVATE KEY-----\n{'?' * 128}\n-----END PRIVATE KEY-----",
]
_PRIVATE_KEYS = [
    line_break.join(
        [
            f"-----BEGIN {key_type}-----",
            *headers,
            *_make_layouts(64) * n_lines,
            f"-----END {key_type}-----",
        ]
    )
    for key_type, headers, n_lines in [
        ("EC PRIVATE KEY", [], 3),
        (
            "RSA PRIVATE KEY",
            ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,????????", ""],
            12,
        ),
        ("PGP PRIVATE KEY BLOCK", ["Version: 2", ""], 8),
    ]
    for line_break in ("\n", "\\n")
]
_PASSPHRASES = [*_make_layouts(4, 6, 8), "?? ? ?? ?", "?-??-?-?"]
_PLACEHOLDERS = [
    "your_?_here",
    "<?-?-?>",
    "${?_?}",
    "os.environ[",
    "changeme",
    "x" * 24,
    "*" * 8,
    "[REDACTED]",
]

FINDING_TEMPLATES = [
    FindingTemplate(
        True,
        _make_layouts(16, prefix="AKIA") + _make_layouts(16, prefix="ASIA"),
        BASE36,
        PROSE_PREFIXES + ASSIGNMENT_PREFIXES,
    ),
    FindingTemplate(
        True,
        _make_layouts(16, prefix="AKIA"),
        string.ascii_uppercase,
        PROSE_PREFIXES + ["access key id "],
    ),
    FindingTemplate(
        True,
        _PROVIDER_KEYS + _SIGNING_SECRETS,
        BASE62,
        PROSE_PREFIXES + ASSIGNMENT_PREFIXES,
    ),
    FindingTemplate(
        True, _make_layouts(10, 16, 20, 32, 40, 64), HEX, ASSIGNMENT_PREFIXES
    ),
    FindingTemplate(
        True, _make_layouts(10, 16, 20, 32, 40, 64), HEX.upper(), ASSIGNMENT_PREFIXES
    ),
    FindingTemplate(
        True,
        _make_layouts(8, 12, 16, 24, 40),
        BASE62 + "!#%+/",
        ASSIGNMENT_PREFIXES + LOGIN_URL_PREFIXES,
    ),
    FindingTemplate(
        True,
        _make_layouts(10, 14, 20, 32),
        string.ascii_letters,
        ASSIGNMENT_PREFIXES + LOGIN_URL_PREFIXES,
    ),
    FindingTemplate(
        True, ["?2024!", "?_?77", "?19?", "4?#?1"], DICTIONARY, ASSIGNMENT_PREFIXES
    ),
    FindingTemplate(True, _make_layouts(32, 40, 48), BASE62, PROSE_PREFIXES),
    FindingTemplate(
        True, _PRIVATE_KEYS, BASE62 + "+/", [*PROSE_PREFIXES, '"private_key": "']
    ),
    FindingTemplate(
        True, _make_layouts(10, 14, 20, 28), BASE62 + " ,;@$&*^~", PASSWORD_PREFIXES
    ),
    FindingTemplate(True, _PASSPHRASES, SYLLABLES, PASSWORD_PREFIXES),
    FindingTemplate(True, _PASSPHRASES, DICTIONARY, PASSWORD_PREFIXES),
    FindingTemplate(
        False, _make_layouts(32, 40, 64), HEX, PROSE_PREFIXES + CHECKSUM_PREFIXES
    ),
    FindingTemplate(
        False,
        ["-".join(_make_layouts(8, 4, 4, 4, 12))],
        HEX,
        PROSE_PREFIXES + CHECKSUM_PREFIXES,
    ),
    FindingTemplate(False, _make_layouts(43, 86), BASE62, CHECKSUM_PREFIXES),
    FindingTemplate(
        False,
        _make_layouts(150, 300),
        BASE62 + "+/",
        PROSE_PREFIXES + ["data:image/png;base64,"],
    ),
    FindingTemplate(False, _make_layouts(20, 24, 40), DIGITS, PROSE_PREFIXES),
    FindingTemplate(False, _make_layouts(6, 7, 8, 12), SYLLABLES, PROSE_PREFIXES),
    FindingTemplate(
        False,
        _make_layouts(6, 7, 8, prefix="Th")
        + _make_layouts(6, 7, prefix="E")
        + ["???-????"],
        SYLLABLES,
        PROSE_PREFIXES,
    ),
    FindingTemplate(
        False,
        _make_layouts(6, 7, 8),
        [syllable.upper() for syllable in SYLLABLES],
        PROSE_PREFIXES,
    ),
    FindingTemplate(
        False,
        ["?_?_?_?", "?-?-?-?-2021", "com/?/?/v2/?", "/?/?/?/?", "-" * 30],
        DICTIONARY,
        PROSE_PREFIXES,
    ),
    FindingTemplate(
        False,
        _make_layouts(4, 5, 6),
        [word.title() for word in DICTIONARY],
        PROSE_PREFIXES + ASSIGNMENT_PREFIXES,
    ),
    FindingTemplate(
        False, _PLACEHOLDERS + ["?.?_?", "get_?_?()"], DICTIONARY, ASSIGNMENT_PREFIXES
    ),
    FindingTemplate(
        False,
        _make_layouts(16, 32),
        HEX,
        ASSIGNMENT_PREFIXES,
        ['"  # dummy value', " (an example)"],
        ["tests/api.py", "docs/a.md"],
    ),
]


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 150
) -> DataFrame:
    """Generate `rows_per_template` deterministic findings per template: (value, before, after, path, is_secret)."""
    array_fields_ddl = ", ".join(
        f"{name} array<string>" for name in FindingTemplate._fields[1:]
    )
    rows = [
        (i, template.is_secret, *map(list, template[1:]))
        for i, template in enumerate(FINDING_TEMPLATES)
    ]
    templates_df = create_literal_df(
        spark, rows, f"shape int, is_secret boolean, {array_fields_ddl}"
    )

    def sample_element(array_col: str, *salts: Column) -> Column:
        return col(array_col)[
            pmod(F.hash("shape", "draw", lit(array_col), *salts), size(array_col))
        ]

    value = transform(
        split(sample_element("layouts"), ""),
        lambda c, i: when(c == "?", sample_element("pieces", i)).otherwise(c),
    )
    return templates_df.withColumn(
        "draw", explode(sequence(lit(1), lit(rows_per_template)))
    ).select(
        concat_ws("", value).alias("value"),
        sample_element("befores").alias("before"),
        sample_element("afters").alias("after"),
        sample_element("paths").alias("path"),
        "is_secret",
    )
