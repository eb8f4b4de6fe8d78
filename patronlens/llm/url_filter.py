"""Classify URLs with explicit host rules, falling back to association rules mined from labelled data.

Everything runs in the JVM, using Spark's FP-growth and built-in functions.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, get_parallelism
from patronlens.functions.fingerprint import quoted_col
from patronlens.llm.rows import unwrap_rows, wrap_rows
from patronlens.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
_ITEMS_PER_CHUNK = 3


class HostRule(NamedTuple):
    """A rule that assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host (after the first ://, up to /, ? or #) and lowercase A-Z; empty for null or without ://."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host, up to ? or #."""
    return _part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercase words of the host, path and query, prefixed by component, e.g. `host:casino`."""

    def tokenize(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(F.lower(_part(url, group)), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
        )
    )


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 10,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
    url_col: str = "url",
    label_col: str = "unwanted",
) -> DataFrame:
    """Mine the minimal token sets that predict unwanted URLs, returning tokens (rarest first), support and confidence.

    A rule has at most `max_tokens` tokens. The unwanted URLs it matches must number at least `min_urls`, and make up
    at least `min_support` of all labelled URLs and `min_confidence` of its matches. The input is not sampled.
    Duplicate URLs count once, as unwanted if any of their labels is true; rows with a null URL or label are ignored.
    """
    df = labelled_df.select(
        quoted_col(url_col).alias("url"),
        quoted_col(label_col).cast("boolean").alias("unwanted"),
    ).dropna()
    urls = df.groupBy("url").agg(F.bool_or("unwanted").alias("unwanted"))
    urls = materialize(urls.withColumn("tokens", tokenize_url(F.col("url"))))
    num_urls = urls.count()
    min_count = max(min_urls, min_support * num_urls)
    url_tokens = urls.select("url", "unwanted", F.explode("tokens").alias("token"))
    frequent_tokens = materialize(_find_frequent_tokens(url_tokens, min_count))
    if frequent_tokens.isEmpty():
        return frequent_tokens.select(
            F.array("token").alias("tokens"),
            *(F.lit(0.0).alias(n) for n in ("support", "confidence")),
        )

    # Prefix each token with its zero-padded frequency so that sorting a rule's items puts the rarest first.
    item = F.format_string("%019d%s", "urls", "token")
    unwanted_tokens = lookup_join(
        url_tokens.filter("unwanted"), frequent_tokens, ["token"]
    )
    baskets = materialize(
        _split_long_baskets(
            unwanted_tokens.groupBy("url").agg(F.collect_list(item).alias("items")),
            max_tokens,
        )
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 1e-6) / baskets.count(),
        numPartitions=get_parallelism(urls.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(F.size("items") <= max_tokens)
    tokens = F.transform(F.sort_array("items"), lambda item: F.substr(item, F.lit(20)))
    candidates = materialize(itemsets.select(tokens.alias("tokens")))

    token_sets = urls.groupBy("tokens").agg(
        F.count("*").alias("urls"), F.count_if("unwanted").alias("hits")
    )
    hits = F.sum("hits")
    rule_stats = (
        _match_rules(token_sets, candidates)
        .groupBy("mined.tokens")
        .agg(
            (hits / num_urls).alias("support"),
            (hits / F.sum("urls")).alias("confidence"),
            (hits >= min_count).alias("enough"),
        )
    )
    rules = materialize(
        rule_stats.filter(
            F.col("enough") & (F.col("confidence") >= min_confidence)
        ).drop("enough")
    )
    redundant_rules = _match_rules(rules.select("tokens"), rules).filter(
        F.size("mined.tokens") < F.size("tokens")
    )
    return materialize(rules.join(redundant_rules, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame,
    host_rules: Sequence[HostRule],
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the host, path, rule, verdict, mined_rule and confidence columns.

    `rule` is the longest matching host rule and determines the verdict; block wins ties. Without one, a URL is blocked
    if it contains all tokens of a mined rule, and `mined_rule` is the highest-confidence match. A URL that is null or
    has no :// gets an empty host and path and is allowed. URLs are never truncated and no rows are dropped.
    """
    url = quoted_col(url_col).cast("string")
    parsed_df = wrap_rows(
        pages, host=url_host(url), path=url_path(url), tokens=tokenize_url(url)
    )
    best_rule = F.min_by(
        "mined", F.struct(-F.col("mined.confidence"), "mined.tokens")
    ).alias("mined")
    matches = materialize(
        _match_rules(parsed_df.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(best_rule)
    )

    def apply_host_rule(rule: HostRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))

    rules_by_priority = sorted(
        host_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    )
    fallback = F.array(F.lit(None), F.when(F.isnull("mined"), ALLOW).otherwise(BLOCK))
    decision = F.coalesce(*map(apply_host_rule, rules_by_priority), fallback)
    classified_df = lookup_join(parsed_df, matches, ["tokens"], "left").withColumns(
        {
            "rule": decision[0],
            "verdict": decision[1],
            "mined_rule": F.array_join(F.sort_array("mined.tokens"), " "),
            "confidence": F.col("mined.confidence"),
        }
    )
    return unwrap_rows(
        classified_df, "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group
    )


def _find_frequent_tokens(url_tokens: DataFrame, min_count: float) -> DataFrame:
    """Return (token, urls) for tokens that occur in at least `min_count` unwanted URLs.

    Tokens that occur in exactly the same URLs, such as the words of one template, are deduplicated to the first in
    sort order. Otherwise every subset of them would yield an equivalent rule.
    """
    token_stats = url_tokens.groupBy("token").agg(
        F.count("*").alias("urls"),
        F.count_if("unwanted").alias("unwanted"),
        F.bit_xor(F.xxhash64("url")).alias("digest"),
    )
    frequent_tokens = token_stats.filter(F.col("unwanted") >= min_count)
    return (
        frequent_tokens.groupBy("urls", "digest")
        .agg(F.min("token").alias("token"))
        .select("token", "urls")
    )


def _split_long_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Replace each long basket with every union of `max_tokens` of its chunks, preserving itemsets up to that size.

    FP-growth enumerates every frequent subset, so it would never finish on a common URL template of forty words.
    Splitting may overcount an itemset, but never loses a candidate.
    """
    num_chunks = F.greatest(
        F.ceil(F.size("items") / _ITEMS_PER_CHUNK).cast("int"), F.lit(max_tokens)
    )
    df = baskets.select(
        F.sort_array("items").alias("items"),
        F.lit(0).alias("chunk"),
        F.array().alias("chosen"),
    )
    for remaining in reversed(range(max_tokens)):
        df = df.withColumn(
            "chunk", F.explode(F.sequence(F.col("chunk") + 1, num_chunks - remaining))
        )
        chunk_items = F.slice(
            "items", (F.col("chunk") - 1) * _ITEMS_PER_CHUNK + 1, _ITEMS_PER_CHUNK
        )
        df = df.withColumn("chosen", F.concat("chosen", chunk_items))
    return df.select(F.col("chosen").alias("items"))


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of its `tokens`, with the matched rule in `mined`.

    The inverted index keys each rule by its rarest token only, so each token set is compared with few rules.
    """
    index = rules.select(
        F.col("tokens")[0].alias("token"), F.struct("*").alias("mined")
    )
    candidates = lookup_join(
        token_sets.withColumn("token", F.explode("tokens")), index, ["token"]
    )
    return candidates.filter(
        F.size(F.array_except("mined.tokens", "tokens")) == 0
    ).drop("token")
