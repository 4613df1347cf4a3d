import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest

from kerbstream.llm.queries import URL_LIST
from kerbstream.llm.url_filter import MinedRule, RuleMiner, classify_urls
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_query_plan, collect_rows

PAGES = "page_id long, url string"
EXAMPLES = "url string, blocked boolean"

# All URLs are synthetic test data.
CASES = {
    "http://EXAMPLE.com/en/1?x#y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
        None,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
        None,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow", None),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow", None),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow", None),
    "x://É.net/fr/\n#/": ("É.net", "/fr/\n", "net/fr/", "block", None),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow", None),
    "http://Free.org/bets/7": (
        "free.org",
        "/bets/7",
        None,
        "block",
        "host:free path:bets",
    ),
    "http://free.com/bets": (
        "free.com",
        "/bets",
        "com/",
        "allow",
        "host:free path:bets",
    ),
    "http://bets.org/free": ("bets.org", "/free", None, "allow", None),
    f"http://free.org/{'a/' * 9000}bets": (
        "free.org",
        f"/{'a/' * 9000}bets",
        None,
        "block",
        "host:free path:bets",
    ),
    "example.com/en/": ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
}


def test_longest_listed_rule_takes_precedence_with_mined_rules_as_fallback(spark):
    rows = [*enumerate(CASES), (None, None), (None, None)]
    classified_df = classify_urls(
        documents(spark, rows, PAGES),
        URL_LIST,
        [MinedRule(("host:free", "path:bets"), 10, 1.0)],
    )
    assert_same_rows(
        collect_rows(classified_df), [(page_id, *CASES[url]) for page_id, url in rows]
    )
    assert "Exchange" not in get_query_plan(
        classify_urls(spark.createDataFrame(rows, PAGES), URL_LIST, [])
    )


def brute_force_rules(examples: list[tuple[list[str], bool]]) -> set[MinedRule]:
    match_counts = Counter()
    blocked_counts = Counter()
    distinct_tokens = sorted({token for tokens, _ in examples for token in tokens})
    rows_by_token = {
        f"path:{token}": {
            row for row, (tokens, _) in enumerate(examples) if token in tokens
        }
        for token in distinct_tokens
    }
    blocked_rows = {row for row, (_, is_blocked) in enumerate(examples) if is_blocked}
    stack = [((token,), rows) for token, rows in rows_by_token.items()]
    while stack:
        itemset, rows = stack.pop()
        if len(rows & blocked_rows) >= 10:
            match_counts[itemset], blocked_counts[itemset] = len(rows), len(
                rows & blocked_rows
            )
            stack += [
                ((*itemset, token), rows & token_rows)
                for token, token_rows in rows_by_token.items()
                if token > itemset[-1]
            ]
    high_confidence = {
        itemset
        for itemset, support in blocked_counts.items()
        if support / match_counts[itemset] >= 0.8
    }
    minimal = [
        itemset
        for itemset in high_confidence
        if all(
            high_confidence.isdisjoint(combinations(itemset, n))
            for n in range(len(itemset))
        )
    ]
    return {
        MinedRule(
            itemset,
            blocked_counts[itemset],
            blocked_counts[itemset] / match_counts[itemset],
        )
        for itemset in minimal
    }


def to_labeled_urls(examples: list[tuple[list[str], bool]]) -> list[tuple[str, bool]]:
    return [(f"x:///{'/'.join(tokens)}", is_blocked) for tokens, is_blocked in examples]


def test_mined_rules_match_brute_force(spark):
    rng, examples = random.Random(0), []
    for _ in range(1500):
        tokens = set(
            rng.sample(
                ["free", "bets", "news", "pills", "shop", "win", "now", "blog"], 4
            )
        )
        should_block = {"free", "bets"} <= tokens or {"win", "now", "shop"} <= tokens
        examples.append((sorted(tokens), should_block != (rng.random() < 0.03)))

    rules = RuleMiner().mine(
        documents(
            spark,
            [*to_labeled_urls(examples), (None, True), ("x:///bets", None)],
            EXAMPLES,
        )
    )
    assert len(rules) == 2
    assert set(rules) == brute_force_rules(examples)


def test_mines_rules_of_individually_uninformative_tokens_in_long_urls(spark):
    rng, examples = random.Random(0), []
    for _ in range(600):
        tokens = rng.sample(ascii_lowercase, 14)
        examples.append((tokens, sum(token in tokens for token in "amz") % 2 == 1))

    rules = RuleMiner().mine(documents(spark, to_labeled_urls(examples), EXAMPLES))
    assert ("path:a", "path:m", "path:z") in [rule.tokens for rule in rules]
    assert set(rules) == brute_force_rules(examples)


def test_each_predictive_token_in_a_repeated_url_yields_a_single_token_rule(spark):
    tokens = [a + b for a, b in combinations("abcdefghijkl", 2)]
    rules = RuleMiner().mine(
        documents(
            spark,
            to_labeled_urls([(tokens, True)] * 50 + [(["ab"], False)] * 100),
            EXAMPLES,
        )
    )
    assert rules == [
        MinedRule((f"path:{token}",), 50, 1.0) for token in tokens if token != "ab"
    ]


def test_always_cooccurring_tokens_are_merged_into_one_item(spark):
    cooccurring = ["".join(letters) for letters in combinations(ascii_lowercase, 3)]
    examples = [([*cooccurring, "z"], True), (cooccurring, False), (["z"], False)] * 12
    rules = RuleMiner().mine(documents(spark, to_labeled_urls(examples), EXAMPLES))
    assert rules == [
        MinedRule(
            ("path:abc", "path:z"),
            12,
            1.0,
            (tuple(f"path:{token}" for token in cooccurring),),
        )
    ]


def test_rule_matches_any_token_in_a_cooccurring_group(spark):
    # All URLs are synthetic test data.
    examples = [
        ("x://free.bets/x", True),
        ("x://free.bets/", False),
        ("x:///x", False),
    ] * 12
    rules = RuleMiner().mine(documents(spark, examples, EXAMPLES))
    pages = enumerate(
        ["x://free.org/x", "x://bets.org/x", "x://free.bets/x", "x://free.bets/y"]
    )
    classified_rows = (
        classify_urls(documents(spark, pages, PAGES), [], rules)
        .orderBy("page_id")
        .collect()
    )
    assert [row[-2:] for row in classified_rows] == [
        ("block", "host:bets|host:free path:x")
    ] * 3 + [("allow", None)]


def test_rule_length_is_not_capped(spark):
    examples = [
        (list("abcdef"), True),
        *((list(subset), False) for subset in combinations("abcdef", 5)),
    ] * 10
    rules = RuleMiner().mine(documents(spark, to_labeled_urls(examples), EXAMPLES))
    assert rules == [MinedRule(tuple(f"path:{token}" for token in "abcdef"), 10, 1.0)]


@pytest.mark.parametrize("rows", [[], [("x://a/", False)] * 20, [("x://a/", True)] * 9])
def test_mines_no_rules_below_minimum_support(spark, rows):
    assert RuleMiner().mine(documents(spark, rows, EXAMPLES)) == []
