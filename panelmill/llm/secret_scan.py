"""Detect and redact credentials in documents.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters out the false
positives. Features and trees are row-level built-in Spark expressions, so redaction is a single scan with no
shuffle. Null and empty texts have no candidates, a null path activates no path features, and the cost per text is
linear in its length. Empty input produces no rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelmill.llm.columns import document_key, expand_struct, let_bind
from panelmill.llm.forest import Forest, fit_forest
from panelmill.storage.scratch import materialize

# Common English words and identifier fragments, used to distinguish identifiers from random strings.
DICTIONARY = """
    access account action add admin all and api app auth base build cache call change check class client code com
    config connect content context control count create current data date default delete description dev doc element
    end env error event example factory field file filter find first for form from function get group handle header
    here home host http image index info ing input instance interface item key last length lib line link list load
    local log main manager max ment message method model module name net new news node not number object open option
    order org out page param pass path point port post private process product project property public query read
    request resource response result return run sample search secret server service session set setting site size
    source start state status store string system table test text that the this time tion title token type update url
    user util value version view web with word work write your
""".split()

# Published formats of some providers' API keys, JSON Web Tokens and private keys.
KNOWN_FORMATS_PATTERN = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}\b|gh[pousr]_\w{36}|github_pat_|glpat-|AIza[\w-]{35}|xox[abprs]-|[sr]k_live_"
    r"|eyJ[\w-]+\.|PRIVATE KEY(?: BLOCK)?-----"
)
CREDENTIAL_KEYWORD_PATTERN = r"(?i:password|passwd|passphrase|pwd|secret|token|credentials?|[_-]key|apikey|bearer)"
_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9_+/-]"
_ASSIGNMENT_PATTERN = r"""[:=][ \t]{0,3}["']?"""
_CREDENTIAL_LOOKBEHIND = rf"""(?<={_ASSIGNMENT_PATTERN})(?<={CREDENTIAL_KEYWORD_PATTERN}["']?[ \t]{{0,3}}{_ASSIGNMENT_PATTERN})"""
# Match through the END line, including any headers, escapes or quotes. If it is missing, consume valid ASCII armour.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END)))*+-----END[A-Z0-9 ]{1,50}-----"
    r"|(?:[A-Za-z-]++: [^\n\\]*+|[A-Za-z0-9+/=]++|\\[nr/]|\s)*+)"
)
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.){{6,}}+(?={quote})" for quote in "\"'"
)
_TOKEN_PATTERNS = {
    "web token": r"eyJ[\w-]++\.[\w-]++\.[\w-]*+",
    "assigned value": rf"""{_CREDENTIAL_LOOKBEHIND}(?:[^\s"',;]|[,;](?![\s"']|\w++=|$)){{6,}}+(?<!-BEGIN)""",
    "password in a URL": r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{4,}+(?=@)",
    "long token": rf"""{_TOKEN_CHAR_PATTERN}{{20,}}+(?<!-BEGIN)(?:=?=(?![\w"'=]))?""",
}
# The lookarounds before each alternative cheaply reject nearly every position in a text.
CANDIDATE_PATTERN = (
    rf"""{_PRIVATE_KEY_PATTERN}|(?<!{_TOKEN_CHAR_PATTERN})(?:(?<=["']){_CREDENTIAL_LOOKBEHIND}(?:{_QUOTED_VALUE_PATTERN})"""
    rf"|(?=\S{{6}})(?:{'|'.join(_TOKEN_PATTERNS.values())}))"
)
# Matches placeholder values and code that looks up a secret.
PLACEHOLDER_PATTERN = r"(?i)^(your|<|\$\{|\{\{|\[redacted|changeme$|(.)\2*+$|[a-z_]++[.(\[][a-z_.()\[]*+$)"
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest, the dictionary used for its features, and the minimum vote fraction to flag a secret."""

    forest: Forest
    dictionary: tuple[str, ...]
    threshold: float = 0.5


def fit_secret_classifier(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 100_000,
) -> SecretClassifier:
    """Train on at most `max_findings` labelled findings (value, before, after, path, is_secret), sampled by hash.

    `scan_secrets` returns these columns, so its output can be relabelled and used for retraining. Rows with a null
    value or label are dropped. If none remain, the classifier flags every candidate as a secret.
    """
    finding = struct("value", "before", "after", "path")
    labelled_df = findings.dropna(subset=["value", "is_secret"])
    sampled_df = labelled_df.orderBy(xxhash64(finding), "is_secret").limit(max_findings)
    train_df = materialize(
        sampled_df.select(
            col("is_secret").cast("int"),
            expand_struct(_extract_features(finding, dictionary)),
        )
    )
    if train_df.isEmpty():
        return SecretClassifier(Forest((1,)), tuple(dictionary))
    forest = fit_forest(
        train_df.coalesce(1), train_df.columns[1:], "is_secret", n_trees, max_depth
    )
    return SecretClassifier(forest, tuple(dictionary))


def scan_secrets(
    docs: DataFrame, classifier: SecretClassifier, path: str | None = None
) -> DataFrame:
    """Score every candidate secret. `path` optionally names the column holding each document's source path.

    Returns:
        One row per candidate: `doc_id`, `start` (0-based) and `length` in characters, `value`, the context `before`
        and `after` it, `path`, `score` and `is_secret`. Duplicate rows are reported once, and null ids are preserved.
    """
    document = struct(document_key().alias("key"), _path(path).alias("path"))
    scored_df = _score_candidates(docs, document, classifier, path).select(
        "row", posexplode("scored").alias("n", "one")
    )
    candidates_df = scored_df.select(
        "row", "n", F.length("one.gap").alias("skipped"), "one.finding.*", "one.score"
    )
    length = F.length("value").cast("long")
    end_offset = F.sum(col("skipped") + length).over(
        Window.partitionBy("row").orderBy("n")
    )
    return candidates_df.distinct().select(
        "row.key.doc_id",
        (end_offset - length).alias("start"),
        length.alias("length"),
        *["value", "before", "after", "path", "score"],
        (col("score") >= classifier.threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path: str | None = None,
    length: str | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all input rows and columns.

    `length` optionally names a text length column to update after redaction. Rows without secrets are unchanged.
    """

    def redact_segment(candidate: Column) -> Column:
        value = when(candidate["score"] >= classifier.threshold, placeholder).otherwise(
            candidate["finding"]["value"]
        )
        return concat(candidate["gap"], value, candidate["rest"])

    redacted_text = concat_ws("", transform("scored", redact_segment))
    redacted_row = col("row").withField("text", redacted_text)
    if length:
        redacted_row = redacted_row.withField(
            length, F.length(redacted_text).cast(docs.schema[length].dataType)
        )
    output_row = when(
        array_max("scored.score") >= classifier.threshold, redacted_row
    ).otherwise(col("row"))
    return _score_candidates(docs, struct("*"), classifier, path).select(
        expand_struct(output_row)
    )


def _path(col_name: str | None) -> Column:
    return (col(col_name) if col_name else lit(None)).cast("string")


def _score_candidates(
    docs: DataFrame, row: Column, classifier: SecretClassifier, path: str | None
) -> DataFrame:
    """Return (row, scored) with each candidate's finding, score, preceding `gap` and, for the last, trailing `rest`."""
    text = col("text").cast("string")

    def build_candidate(gaps: Column, value: Column, i: Column) -> Column:
        finding = struct(
            value.alias("value"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            _path(path).alias("path"),
        )
        trailing_text = when(i + 2 == size(gaps), gaps[i + 1]).otherwise("")
        features = let_bind(
            finding,
            lambda bound_finding: _extract_features(
                bound_finding, classifier.dictionary
            ),
        )
        return struct(
            finding.alias("finding"),
            features.alias("features"),
            gaps[i].alias("gap"),
            trailing_text.alias("rest"),
        )

    def build_candidates(matches: Column) -> Column:
        structs = let_bind(
            split(text, CANDIDATE_PATTERN),
            lambda gaps: transform(matches, lambda x, i: build_candidate(gaps, x, i)),
        )
        return when(size(matches) > 0, structs)

    candidates = let_bind(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), build_candidates
    )
    scoring_sql = f"transform(found, c -> struct(c.finding, c.gap, c.rest, {classifier.forest.sql('c.features')} AS score))"
    candidates_df = docs.select(row.alias("row"), candidates.alias("found"))
    return candidates_df.select(
        "row", expand_struct(struct(expr(scoring_sql).alias("scored")))
    )


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    value = finding["value"]
    before, after, path = (
        coalesce(finding[name], lit("")) for name in ("before", "after", "path")
    )

    def match_ratio(pattern: str) -> Column:
        matched = concat_ws("", regexp_extract_all(value, lit(pattern), 0))
        return F.length(matched) / greatest(F.length(value), lit(1))

    words_longest_first = sorted(map(re.escape, dictionary), key=len, reverse=True)
    features = {
        "length": F.length(value),
        "class_transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Za-z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "vowel_transitions": match_ratio(
            "(?i)[aeiouy](?=[a-z&&[^aeiouy]])|[a-z&&[^aeiouy]](?=[aeiouy])"
        ),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9A-Fa-f]"),
        "dictionary_coverage": match_ratio(f"(?i){'|'.join(words_longest_first)}"),
        "known_format": value.rlike(KNOWN_FORMATS_PATTERN),
        "placeholder": value.rlike(PLACEHOLDER_PATTERN),
        "settings_path": path.rlike(
            r"(?i)config|secret|credential|\.(env|ini|pem|properties|toml|ya?ml)$"
        ),
        "sample_path": path.rlike(
            r"(?i)test|spec|example|sample|fixture|\bdocs?\b|\.(lock|md)$"
        ),
        "credential_before": before.rlike(
            rf"{CREDENTIAL_KEYWORD_PATTERN}(\W+is)?\W{{0,8}}\z|://[^\s:/@]+:\z"
        ),
        "checksum_before": before.rlike(
            r"(?i)(commit|sha-?\d*|md5|checksum|digest|hash|etag|uuid|\bid|base64)\W*\z"
        ),
        "sample_nearby": concat_ws(" ", before, after).rlike(
            r"(?i)(?<![\w.@])(example|dummy|sample|fake)(?![\w.])"
        ),
    }
    return struct(
        *[feature.cast("double").alias(name) for name, feature in features.items()]
    )
