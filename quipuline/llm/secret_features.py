"""Regex patterns for candidate secrets and feature extraction for the random forest."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
)

URL_USER_PATTERN = r"://[\w.%-]{0,32}:"
URL_PASSWORD_PATTERN = rf"(?<=:)(?<={URL_USER_PATTERN})[\p{{Graph}}&&[^@/]]++(?=@)"
# Matches a value after =, : or =>, stopping at the next URL parameter. Scheme and port colons are not assignments.
ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:]>?[ \t]{0,8}["']?)(?!>|//|(?<=:)\d{1,5}/)"""
    r"""(?:(?!&\w+=)[\p{Graph}&&[^"'`,;]]){8,}+"""
)
KEY_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# The assignment lookbehind is expensive. These two guards skip it for short words and words that follow prose.
LONG_ENOUGH = r"(?=[!-~]{8})"
NOT_IN_PROSE = r"(?<![^=:> \t] )"
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{URL_PASSWORD_PATTERN}|{LONG_ENOUGH}(?:{NOT_IN_PROSE}{ASSIGNED_VALUE_PATTERN}|{KEY_PATTERN}))"
CONTEXT_CHARACTERS = 48

# Words that are common in identifiers, paths and placeholders, but not in random keys.
DICTIONARY = """access account add admin api app application auth base buffer build cache change check class client
    code config connection content context count create data default delete demo docs dummy env error event example
    factory fake field file format get handler here home http image index info input insert item key lib list load
    local log main manager message method model name network none null object option output page pass path
    placeholder private project public query read redacted replace request resource response result sample secret
    server service session set source src state static status store string system table task temp test text the time
    token type update user util value version view word write your""".split()
# Context keywords that indicate a credential, a harmless identifier or a placeholder.
CREDENTIAL_WORDS = "token secret password passwd pwd key credential auth bearer".split()
IDENTIFIER_WORDS = (
    "commit revision sha md5 checksum digest hash etag integrity uuid _id".split()
)
PLACEHOLDER_WORDS = "example dummy fake placeholder sample".split()
# Path patterns for config files and for files that typically contain harmless random strings.
SETTINGS_PATH_PATTERN = (
    r"(?i)\.env|config|settings|credentials|\.ya?ml|\.properties|\.ini"
)
HARMLESS_PATH_PATTERN = r"(?i)lock|test|fixture|docs?/|example|changelog"


def features(finding: Column) -> Column:
    """Build the feature array from a struct of a ``value``, its ``before`` and ``after`` context, and its ``path``."""
    value = finding["value"]
    before = lower(finding["before"])
    after = lower(finding["after"])
    length = greatest(F.length(value), lit(1))

    def match_fraction(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def transition_rate(*patterns: str) -> Column:
        return regexp_count(value, lit("|".join(patterns))) / length

    def is_preceded_by(keywords: list[str]) -> Column:
        return before.rlike(rf"({'|'.join(keywords)})\w*(\W+\w+)?\W*$")

    feature_columns = [
        length,
        transition_rate("[A-Za-z](?=[0-9])", "[0-9](?=[A-Za-z])"),
        transition_rate("[a-z](?=[A-Z])", "[A-Z](?=[a-z])"),
        transition_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        transition_rate(r"(.)(?=\1)"),
        match_fraction("[0-9]"),
        match_fraction("(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))),
        finding["path"].rlike(SETTINGS_PATH_PATTERN),
        finding["path"].rlike(HARMLESS_PATH_PATTERN),
        is_preceded_by(CREDENTIAL_WORDS)
        | (before.rlike(f"{URL_USER_PATTERN}$") & after.startswith("@")),
        is_preceded_by(IDENTIFIER_WORDS),
        before.rlike(r"""[=:] ?["']?$"""),
        concat_ws(" ", before, after).rlike("|".join(PLACEHOLDER_WORDS)),
    ]
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in feature_columns)
    )
