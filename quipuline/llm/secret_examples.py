"""Synthetic labelled findings for training the secret classifier until reviewed findings are available.

Each value is generated deterministically from the row id and mimics either a common credential format or
a typical false positive of a regex scanner.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    replace,
    sequence,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from quipuline.llm.secret_features import DICTIONARY

# Text that precedes a value, grouped by context type.
CONTEXT_PREFIXES = {
    "credential": [
        'token = "',
        "API_KEY=",
        "password: ",
        'client_secret": "',
        "Authorization: Bearer ",
        "my key is ",
    ],
    "identifier": [
        "commit ",
        "sha256: ",
        'request_id = "',
        'integrity": "',
        "ETag: ",
        "the checksum is ",
    ],
    "assignment": ['value = "', "DATA=", "target: ", 'name": "'],
    "prose": ["", "as shown in ", "and then the ", "see ", "de la ", "end.\n"],
}
CONTEXT_SUFFIXES = ['"\n', "\n", " and so on", ". Next", '", "other', " # example", ""]
PATHS = {
    "settings": [".env", "config/production.yml", "app/settings.py"],
    "harmless": ["package-lock.json", "tests/fixtures/data.json", "docs/guide.md"],
    "other": ["src/main.py", "forum", "news", ""],
}
SYLLABLES = "an ber ble con de en er ge heit in ing la ment on que re sch st ter th tion ung ver".split()


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``."""
    values = _values()
    options = {"shape": values, "lead": CONTEXT_PREFIXES, "place": PATHS}
    kinds = {
        name: _random_choice(name, list(by_kind)) for name, by_kind in options.items()
    }
    value_kind = col("shape")
    context_kind = col("lead")
    path_kind = col("place")
    in_secret_context = (context_kind == "credential") | (
        (context_kind == "assignment") & (path_kind == "settings")
    )
    is_secret = (
        (value_kind == "prefixed key")
        | (
            value_kind.isin("random key", "capital key")
            & (
                in_secret_context
                | ((context_kind != "identifier") & (path_kind != "harmless"))
            )
        )
        | (value_kind.isin("hexadecimal", "uuid") & in_secret_context)
        | (value_kind.isin("password", "short code") & (context_kind == "credential"))
    )
    return (
        spark.range(num_rows, numPartitions=1)
        .withColumns(kinds | _random_strings())
        .select(
            _select_by_kind(value_kind, values).alias("value"),
            _select_by_kind(
                context_kind,
                {
                    kind: _random_choice("before", texts)
                    for kind, texts in CONTEXT_PREFIXES.items()
                },
            ).alias("before"),
            _random_choice("after", CONTEXT_SUFFIXES).alias("after"),
            _select_by_kind(
                path_kind,
                {kind: _random_choice("path", paths) for kind, paths in PATHS.items()},
            ).alias("path"),
            is_secret.alias("is_secret"),
        )
    )


def _random_strings() -> dict[str, Column]:
    """Return the pseudorandom columns from which each row's value is built."""
    hexadecimal = sha2(col("id").cast("string"), 512)
    return {
        "hexadecimal": hexadecimal,
        "base64": left(F.base64(unhex(hexadecimal)), 20 + _random_index("length", 44)),
        "words": _random_choices("word", DICTIONARY, 2 + _random_index("words", 4)),
        "long_word": array_join(
            _random_choices("syllable", SYLLABLES, 4 + _random_index("syllables", 9)),
            "",
        ),
    }


def _values() -> dict[str, Column]:
    hexadecimal, base64, words, long_word = map(
        col, ("hexadecimal", "base64", "words", "long_word")
    )
    alphanumeric = translate(base64, "+/", "xY")
    snake_case = concat_ws("_", words)
    camel_case = replace(initcap(concat_ws(" ", words)), lit(" "))
    password_suffix = concat(
        _random_index("digits", 9999).cast("string"),
        _random_choice("sign", ["", "!", "#x"]),
    )
    return {
        "prefixed key": concat(
            _random_choice("prefix", ["sk-", "pat_", "key_live_", "tok-1-"]),
            alphanumeric,
        ),
        "random key": _random_column("alphabet", [alphanumeric, base64]),
        "capital key": upper(alphanumeric),
        "hexadecimal": left(
            _random_column("case", [hexadecimal, upper(hexadecimal)]),
            24 + 8 * _random_index("length", 6),
        ),
        "uuid": regexp_replace(
            hexadecimal, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "password": concat(initcap(left(long_word, lit(7))), password_suffix),
        "short code": left(alphanumeric, 8 + _random_index("length", 7)),
        "identifier": _random_column("style", [snake_case, camel_case]),
        "reference": _random_column(
            "style", [concat_ws("/", words), concat(lit("$"), upper(snake_case))]
        ),
        "mask": repeat(
            _random_choice("filler", ["x", "*", "0", "X"]),
            8 + _random_index("length", 32),
        ),
        "long word": _random_column(
            "case", [long_word, initcap(long_word), upper(long_word)]
        ),
        "number": left(
            regexp_replace(hexadecimal, "[a-f]", ""), 8 + _random_index("length", 16)
        ),
    }


def _random_index(seed: str, num_choices: int, *salt: Column) -> Column:
    return pmod(xxhash64("id", lit(seed), *salt), lit(num_choices)).cast("int")


def _random_choice(seed: str, options: Sequence[str], *salt: Column) -> Column:
    return split(lit("|".join(options)), r"\|")[
        _random_index(seed, len(options), *salt)
    ]


def _random_choices(seed: str, options: Sequence[str], count: Column) -> Column:
    return transform(
        sequence(lit(1), count),
        lambda position: _random_choice(seed, options, position),
    )


def _random_column(seed: str, options: Sequence[Column]) -> Column:
    return array(*options)[_random_index(seed, len(options))]


def _select_by_kind(kind: Column, options: dict[str, Column]) -> Column:
    return coalesce(*(when(kind == name, option) for name, option in options.items()))
