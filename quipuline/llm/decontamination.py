"""Finding benchmark items in documents, also where their numbers, names or units were changed.

Both sides become templates in which those tokens are typed *slots*. Windows of the templates are joined
on their hash, behind a Bloom filter so that only likely matches are shuffled. A stretch that matches an
item's template counts only if its slots are filled consistently: where the item repeats a value the
document repeats one too, and different values stay different. All of it runs in built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from quipuline.llm.bloom import BlockedBloomFilter
from quipuline.llm.documents import (
    select_unique_texts,
    deduplicate_by_id,
    sanitized_text,
)
from quipuline.sources.scratch import materialize

# Scripts written without spaces, in which each character is a token.
CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
TOKEN = rf"[a-zA-Z\p{{L}}\p{{M}}&&[^{CJK_RANGES}]]+|[0-9]+(?:[.,][0-9]+){{0,6}}|[{CJK_RANGES}%°$€£¥]"

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million""".split()
# Units of length, mass, volume, time, speed, temperature and money. The names also count in the plural.
UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram
    ton ounce pound milliliter liter litre cup pint gallon second minute hour day week month year degree cent dollar
    euro""".split()
UNIT_SYMBOLS = """mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml sec min h hr mph kph ° % percent
    $ € £ ¥""".split()
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
# Words that have a capital only because they open a sentence.
SENTENCE_STARTERS = """a after an and are as at but by can did do does each find for from he her his how if in is it on she so
    that the their then there these they this to we what when where which who why with you""".split()

# A window with fewer fixed words would match any table of numbers or list of names.
MIN_LITERAL_WORDS = 3
MIN_TOKENS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.75,
) -> DataFrame:
    """One row for each document and benchmark ``item_id`` that it holds.

    It holds an item if matching windows cover ``min_tokens`` of the item's tokens, or the share
    ``min_coverage`` of them. The row gives these as ``matched_tokens`` and ``coverage``, and tells whether any
    slot was ``reparameterised``. Punctuation and spacing do not matter, nor does a change to all upper or all
    lower case. An item shorter than ``window`` must match whole. Null items, and those of under five tokens or
    nearly all slots, match nothing. Rows without an id are left out, and rows that share one are one document.
    """
    index = materialize(_build_benchmark_windows(benchmark, window), "item-windows")
    widths = [row["width"] for row in index.select("width").distinct().collect()]
    templates = _build_templates(select_unique_texts(docs)).withColumn(
        "width", explode(lit(widths or [window]))
    )
    likely = BlockedBloomFilter.of(index, "digest").possible_hits(
        _explode_windows(templates, window), "digest"
    )
    found = likely.select(
        "doc_id",
        "digest",
        "template",
        col("place").alias("at"),
        col("words").alias("found"),
    )
    matches = found.join(index, ["digest", "template"])

    fillings = F.filter(
        arrays_zip("template", "words", "found"),
        lambda token: _is_placeholder(token["template"]),
    )
    changed = (col("words") != col("found")).alias("changed")
    pair = ["doc_id", "item_id", "n_tokens"]
    stretches = matches.groupBy(
        *pair, "variant", (col("at") - col("place")).alias("shift")
    ).agg(
        array_distinct(flatten(collect_list(fillings))).alias("fillings"),
        collect_list(struct("place", "width", changed)).alias("windows"),
    )
    counted = stretches.select(
        *pair,
        _consistency_score(col("fillings")).alias("consistency"),
        inline("windows"),
    )
    counted = counted.filter(~col("changed") | (col("consistency") >= min_consistency))

    places = sequence("place", col("place") + col("width") - 1)
    totals = counted.groupBy(*pair).agg(
        size(array_distinct(flatten(collect_set(places)))).alias("matched_tokens"),
        bool_or("changed").alias("reparameterised"),
    )
    coverage = col("matched_tokens") / col("n_tokens")
    held = totals.filter(
        (col("matched_tokens") >= min_tokens) | (coverage >= min_coverage)
    )
    return held.select(
        "doc_id",
        "item_id",
        "matched_tokens",
        coverage.alias("coverage"),
        "reparameterised",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, one row per id."""
    docs = deduplicate_by_id(docs)
    leaks = materialize(
        find_contamination(docs, benchmark).select("doc_id").distinct(), "leaks"
    )
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _to_template_token(token: Column, word: Column) -> Column:
    """A token's place in a template, from its spelling and its lower-case form."""
    has_mixed_case = (token != word) & (token != upper(token))
    return (
        when(((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS), "<number>")
        .when(word.isin(UNITS), "<unit>")
        .when(has_mixed_case & ~word.isin(SENTENCE_STARTERS), "<name>")
        .otherwise(word)
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its lower-case ``words`` and its ``template``, two arrays of one length."""
    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(TOKEN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _to_template_token))
        .drop("text", "tokens")
    )


def _explode_windows(templates: DataFrame, widest: int) -> DataFrame:
    """One row per window of ``width`` tokens: its ``place``, its ``digest`` and its part of both arrays."""
    place, width = col("place"), col("width")
    last = size("template") - width
    tokens = (
        when(width > step, col("template")[place + step]) for step in range(widest)
    )
    return templates.withColumn(
        "place", explode(when(last >= 0, sequence(lit(0), last)))
    ).withColumns(
        {
            "digest": xxhash64(*tokens),
            **{name: F.slice(name, place + 1, width) for name in ("words", "template")},
        }
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows of each item as written, and in lower case for documents in which names cannot be told.

    Capitals do not always lead back to the same letters (ß becomes SS), so that spelling is indexed as well.
    """
    items = benchmark.select("item_id", sanitized_text())
    spellings = array("text", lower("text"), upper("text"))
    variants = _build_templates(
        items.select("item_id", explode(spellings).alias("text"))
    ).distinct()
    templates = variants.withColumn("variant", xxhash64("words", "template"))
    templates = templates.withColumns(
        {"n_tokens": size("words"), "width": least(size("words"), lit(window))}
    )
    fixed_words = size(F.filter("template", lambda token: ~_is_placeholder(token)))
    windows = _explode_windows(templates.filter(col("n_tokens") >= MIN_TOKENS), window)
    return windows.filter(fixed_words >= MIN_LITERAL_WORDS)


def _consistency_score(fillings: Column) -> Column:
    """1 if the distinct fillings map the item's values one to one onto the document's, and less for each clash."""
    values = least(
        size(array_distinct(fillings["words"])), size(array_distinct(fillings["found"]))
    )
    return coalesce(try_divide(values, size(fillings)), lit(1.0))
