"""URL parsing, tokenisation, and allowlist/blocklist matching by host and path."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from kerbstream.llm.documents import ascii_lower

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def host(url: Column) -> Column:
    """Extract the host: the text from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.

    The host and all other URL components are empty if the URL is null or has no ``://``.
    """
    return ascii_lower(_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def tokens(url: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens, each prefixed with its URL component, e.g. ``host:casino``."""

    def tokenise_part(prefix: str, group_index: int) -> Column:
        words = regexp_extract_all(lower(_part(url, group_index)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenise_part("host", 1),
            tokenise_part("path", 2),
            tokenise_part("query", 3),
        )
    )


@dataclass(frozen=True)
class ListedRule:
    """An allowlist or blocklist entry for a host and all its subdomains, limited to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def match_listed_rules(
    host: Column, path: Column, rules: Iterable[ListedRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties.

    The rules are compiled into a single expression, which suits short, manually maintained lists.
    """

    def build_match_expr(rule: ListedRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return coalesce(
        *map(build_match_expr, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))
