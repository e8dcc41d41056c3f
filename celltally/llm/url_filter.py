"""Classify pages by URL using explicit host and path rules, falling back to a weighted vocabulary."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from celltally.llm.runtime import apply_to_column

# Terms that indicate adult, gambling, pharma spam or piracy sites and rarely have another meaning.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "casino",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
)

# Terms that are harmless on their own. Common words have weight 1; words that suggest spam have weight 2.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "bonus",
            "buy",
            "cash",
            "cheap",
            "click",
            "free",
            "girls",
            "hot",
            "track",
            "win",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "ads",
            "adult",
            "bet",
            "bets",
            "betting",
            "escort",
            "jackpot",
            "keygen",
            "nude",
        ),
        2.0,
    ),
    **dict.fromkeys(
        (
            "payday",
            "pills",
            "poker",
            "sex",
            "sexy",
            "slots",
            "spam",
            "torrent",
            "webcam",
        ),
        2.0,
    ),
}

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TERM_MATCH_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches `host` and `path`."""
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: any strict term, or distinct soft terms whose weights sum to at least `soft_limit`.

    Terms must be lowercase. A term only matches when not adjacent to a letter, so `sex` does not match `sussex`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 3.0

    def __post_init__(self):
        terms = [*self.strict, *self.soft]
        if not terms or not all(term and term == term.lower() for term in terms):
            raise ValueError("a vocabulary needs terms, non-empty and in lower case")
        if not all(0 < weight < self.soft_limit for weight in self.soft.values()):
            raise ValueError(
                "a soft term must weigh something, but less than soft_limit"
            )

    def find(self, urls: pa.Array) -> pa.Array:
        """Find the distinct terms in each percent-decoded URL in a single pass, using an Aho-Corasick automaton."""
        automaton = ahocorasick.Automaton()
        strict_terms = set(self.strict)
        for term in (*strict_terms, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(url: str) -> tuple[list[str], list[str], float]:
            text = f" {unquote(url).lower()} "
            matches = {
                term
                for end_index, term in automaton.iter(text)
                if not text[end_index - len(term)].isalpha()
                and not text[end_index + 1].isalpha()
            }
            soft_matches = sorted(matches - strict_terms)
            return (
                sorted(matches & strict_terms),
                soft_matches,
                sum(self.soft[term] for term in soft_matches),
            )

        return pa.array(
            [match_terms(url or "") for url in urls.to_pylist()], _TERM_MATCH_TYPE
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Return each row as a `page` struct with its URL's `host`, `path`, matching `rule`, `verdict` and matched terms.

    The host follows the first `://` in `url`, with ASCII letters lowercased, and the path excludes any query or
    fragment. The longest matching rule takes precedence, with ties resolved as `block`. Rules compile to a single
    expression, so they suit hundreds of overrides rather than a full blocklist. If no rule matches, the vocabulary
    determines the verdict from the entire URL, regardless of length.

    A null URL, or one without `://`, has an empty host and path. Duplicate rows get the same verdict. Input columns
    are nested in `page`, so their names cannot collide with the output columns. Empty input returns no rows.
    """
    vocabulary = vocabulary or Vocabulary()
    url = coalesce("url", lit(""))
    match_schema = "strict_terms array<string>, soft_terms array<string>, weight double"
    parsed_df = pages.select(
        struct("*").alias("page"),
        translate(
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            _UPPER_CASE,
            _UPPER_CASE.lower(),
        ).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        apply_to_column(pages.sparkSession, vocabulary.find, url, match_schema).alias(
            "hits"
        ),
    )
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )

    def get_first_match(values: Sequence[str], default: Column) -> Column:
        cases = (
            when(rule.fits(col("host"), col("path")), value)
            for rule, value in zip(ranked_rules, values)
        )
        return coalesce(*cases, default)

    is_blocked_by_terms = (size("hits.strict_terms") > 0) | (
        col("hits.weight") >= vocabulary.soft_limit
    )
    rule_name = get_first_match(
        [rule.host + rule.path for rule in ranked_rules], lit(None).cast("string")
    )
    verdict = get_first_match(
        [rule.verdict for rule in ranked_rules],
        when(is_blocked_by_terms, "block").otherwise("allow"),
    )
    return parsed_df.select(
        "page",
        "host",
        "path",
        rule_name.alias("rule"),
        verdict.alias("verdict"),
        "hits.*",
    )
