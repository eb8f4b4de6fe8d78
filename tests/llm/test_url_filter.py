"""Tests that host rules take precedence and mined rules match brute-force itemset counting. The URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from patronlens.llm import queries
from patronlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    HostRule,
    classify_urls,
    mine_block_rules,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, read_rows, collect_tuples


def labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled unwanted if they have a casino host or a cheap-pills path, with 2% label noise."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki", "mail"])
        adjective = rng.choice(["cheap", "fine", "old"])
        noun = rng.choice(["pills", "books", "tools", "maps"])
        is_unwanted = host == "casino" or (adjective, noun) == ("cheap", "pills")
        rows.append(
            (
                f"https://{host}.test/{adjective}-{noun}/{seed}{i}",
                is_unwanted != (rng.random() < 0.02),
            )
        )
    return rows


def mine(spark, rows):
    return mine_block_rules(
        with_conflicting_columns(make_df(spark, "url string, unwanted boolean", rows))
    )


def pages(spark, urls):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string", enumerate(urls))
    )


def test_mined_rules_match_brute_force_itemset_counts(spark):
    rows = labelled_urls(1, 1500)
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, label in rows:
        _, host, _, adjective, noun = re.findall("[a-z]+", url)
        tokens = [f"host:{host}", f"path:{adjective}", f"path:{noun}"]
        itemsets = [
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * label)
    candidates = {
        tokens
        for tokens, count in unwanted_counts.items()
        if count >= 10 and count / total_counts[tokens] >= 0.8
    }
    expected = {
        tokens: pytest.approx(
            (
                unwanted_counts[tokens] / 1500,
                unwanted_counts[tokens] / total_counts[tokens],
            )
        )
        for tokens in candidates
        if not any(other < tokens for other in candidates)
    }
    rules = mine(
        spark, [*rows, *rows[:99], (None, True), ("http://casino.test/", None)]
    ).collect()
    assert {
        frozenset(rule.tokens): (rule.support, rule.confidence) for rule in rules
    } == expected and len(rules) == 2


def test_mined_rules_classify_held_out_urls_and_host_rules_take_precedence(
    spark, no_broadcast
):
    held_out = labelled_urls(2, 500)
    urls = [*(url for url, _ in held_out), "http://casino.museum.test/"]
    classified_df = classify_urls(
        pages(spark, urls),
        [HostRule(ALLOW, "museum.test", "/")],
        mine(spark, labelled_urls(1, 1500)),
    )
    *predictions, overridden_row = collect_tuples(
        classified_df, "page_id", "verdict", "mined_rule"
    )
    assert (
        sum(
            (verdict == BLOCK) == label
            for (_, verdict, _), (_, label) in zip(predictions, held_out)
        )
        > 0.95 * 500
    )
    assert overridden_row[1:] == (ALLOW, "host:casino")


def test_long_frequent_url_template_yields_one_rule(spark):
    spam_rows = [
        (f"http://ads.example/{generate_text(1, 200).replace(' ', '/')}/{n}", True)
        for n in range(100)
    ]
    assert (
        mine(
            spark, spam_rows + [(url, False) for url, _ in labelled_urls(1, 200)]
        ).count()
        == 1
    )


def test_frequent_template_with_shared_tokens_avoids_combinatorial_explosion(spark):
    words = list(dict.fromkeys(generate_text(1, 200).split()))[:40]
    template_rows = [
        (f"http://hub.test/{'/'.join(words)}/{n}", n % 4 == 0) for n in range(60)
    ]
    single_word_rows = [(f"http://other.test/{word}", False) for word in words]
    rules = mine(
        spark, template_rows + single_word_rows + labelled_urls(1, 600)
    ).collect()
    assert sorted(sorted(rule.tokens) for rule in rules) == [
        ["host:casino"],
        ["path:cheap", "path:pills"],
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/A?x=/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "x\n://É.example.com/de/\n://net/": (
            "É.example.com",
            "/de/\n://net/",
            "example.com/de/",
            BLOCK,
        ),
        "://org/fr/" + "a/" * 50_000: ("org", "/fr/" + "a/" * 50_000, "org/fr/", ALLOW),
        **dict.fromkeys([None, "", "example.net/de/", "://"], ("", "", None, ALLOW)),
    }
    pages_df = pages(spark, cases)
    classified_df = classify_urls(
        pages_df.union(pages_df), queries.HOST_RULES, mine(spark, [])
    )
    expected = [
        (page_id, *case)
        for page_id, case in enumerate(cases.values())
        for _ in range(2)
    ]
    assert collect_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == expected and preserves_conflicting_columns(classified_df)


def test_ties_resolve_to_block_and_empty_input_returns_no_rows(spark):
    host_rules = [HostRule(ALLOW, "a.test", "/"), HostRule(BLOCK, "test", "/b/")]
    mined_rules = mine(spark, [])
    assert collect_tuples(
        classify_urls(pages(spark, ["http://a.test/b/"]), host_rules, mined_rules),
        "verdict",
    ) == [(BLOCK,)]
    assert classify_urls(pages(spark, []), [], mined_rules).count() == 0


def test_every_sample_page_is_classified(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert collect_tuples(classified_df, "page_id") == sorted(
        (row["page_id"],) for row in read_rows(sample_dir, "pages")
    )
    assert set(collect_tuples(classified_df, "verdict")) == {(ALLOW,), (BLOCK,)}
