"""Judging URLs by a list of blocked URLs and by rules for hosts and paths, in built-in functions.

Each URL is turned into the few keys under which an entry could fit it: its canonical form, and its host's
parent domains with the starts of its path. A blocked Bloom filter of all entries discards nearly every key
where it is made. Only the possible hits reach an exact join, which removes the false positives. So the
list may be far too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quipuline.llm.bloom import BlockedBloomFilter
from quipuline.llm.documents import lower_ascii
from quipuline.operators.relational import join_null_safe
from quipuline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that tell where a visitor came from rather than which page is meant.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|ref|gclid|fbclid|msclkid)(=|$)"


def canonicalize_url(url: Column) -> Column:
    """One spelling for all URLs of a page; empty for a null URL or one without ``://``.

    It has no scheme, user, default port, ``www.`` or ``m.``, closing slash, tracking parameter or fragment,
    and its other parameters are sorted.
    """
    host = regexp_replace(
        _extract_host(url), r"^(.*@)?((www|m)\.)?|\.?(:(80|443))?$", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda each: (each != "") & ~each.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "(?s)^(?=.)", "?")
    return concat(host, rtrim(_extract_url_part(url, 2), lit("/")), query)


def classify_urls(
    pages: DataFrame, blocked: DataFrame, rules: DataFrame, bits_per_entry: float = 24
) -> DataFrame:
    """Per row of ``(page_id, url)``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the path starts with its own.
    The longest that fits decides, and ``block`` wins a tie. Without one, a page is blocked if its canonical
    URL is that of a ``url`` in ``blocked``. A null URL, or one without ``://``, has an empty host and path
    and is allowed. Entries without a host, or with another verdict than ``allow`` and ``block``, are ignored.
    """
    entries = materialize(_build_filter_entries(blocked, rules), "url-entries")
    # At most one pair per number of labels in a host and length of a path.
    shapes = (
        entries.filter("is_rule").select("labels", "path_length").distinct().collect()
    )

    url = col("url")
    parsed = pages.select(
        "page_id",
        "url",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    keys = parsed.select(
        "page_id", "url", inline(_build_lookup_keys(shapes))
    ).withColumn("digest", xxhash64("is_rule", "key"))
    possible = BlockedBloomFilter.of(entries, "digest", bits_per_entry).possible_hits(
        keys, "digest"
    )
    hits = possible.join(entries.hint("shuffle_hash"), ["digest", "is_rule", "key"])

    ranked = struct(length("key").alias("length"), "verdict", "key")
    decided = hits.groupBy("page_id", "url").agg(
        F.max(when(col("is_rule"), ranked)).alias("best"),
        bool_or(~col("is_rule")).alias("listed"),
    )
    listed = coalesce("listed", lit(False))
    return join_null_safe(parsed, decided, ["page_id", "url"], "left").select(
        "page_id",
        "host",
        "path",
        col("best.key").alias("rule"),
        coalesce("best.verdict", when(listed, BLOCK).otherwise(ALLOW)).alias("verdict"),
        listed.alias("listed"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))


def _extract_host(url: Column) -> Column:
    return lower_ascii(_extract_url_part(url, 1))


def _build_filter_entries(blocked: DataFrame, rules: DataFrame) -> DataFrame:
    urls = blocked.filter(_extract_host(col("url")) != "")
    urls = urls.select(
        lit(False).alias("is_rule"), canonicalize_url(col("url")).alias("key")
    )
    path = coalesce("path", lit(""))
    rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        lit(True).alias("is_rule"),
        concat(lower_ascii(col("host")), path).alias("key"),
        "verdict",
        size(split("host", r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )
    entries = urls.unionByName(rules, allowMissingColumns=True).distinct()
    return entries.withColumn("digest", xxhash64("is_rule", "key"))


def _build_lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """A URL's canonical form, and the text that a fitting rule of each shape would have."""

    def key(is_rule: bool, text: Column) -> Column:
        return struct(lit(is_rule).alias("is_rule"), text.alias("key"))

    def rule_text(shape: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(domain, left("path", shape[1]))

    pairs = from_json(lit(str([list(shape) for shape in shapes])), "array<array<int>>")
    texts = array_distinct(transform(pairs, rule_text))
    return array_append(
        transform(texts, lambda text: key(True, text)),
        key(False, canonicalize_url(col("url"))),
    )
