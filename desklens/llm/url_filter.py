"""URL filtering with allow and block rules, scaling to millions of patterns.

A URL's host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
lowercased; its path then runs to the next ``?`` or ``#``. Both are empty if the URL is null or has
no ``://``. Patterns match anywhere in the concatenated host, path and query (the address):

====== =========================================================================
``||`` at the start: the start of the host, or of any of its labels
``|``  at the start or end: the start or end of the address
``*``  any characters
``<``  the start of a token, which is a run of ASCII letters and digits
``>``  the end of a token
====== =========================================================================

For example, ``||example.com/en/`` matches a site's English pages, including all subdomains, and
``<casino>`` matches a whole word.

Rules are stored in an inverted index. Each is keyed by a token that every matching URL must
contain, choosing the one found in the fewest input URLs. A URL's tokens are used to look up
candidate rules, and only their regular expressions are evaluated. A rule without a complete token,
such as ``*ads*``, is evaluated on every URL. If the index can be broadcast, pages are not shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from desklens.llm.rows import pack_rows, text_column, unpack_rows
from desklens.llm.text import lower_ascii
from desklens.operators.joins import lookup_join
from desklens.sources.sized import SizedFrame, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_CHARS = "A-Za-z0-9"
_TOKEN_PATTERN = f"[{_TOKEN_CHARS}]+"
_MATCH_ALL_TOKEN = ""  # Sentinel token added to every URL


class Rule(NamedTuple):
    """A URL pattern and its verdict.

    If several rules match a URL, precedence goes to the highest priority, then the longest pattern,
    then a block rule. With ``ignore_case``, ASCII letters match case-insensitively.
    """

    verdict: str
    pattern: str
    priority: int = 0
    ignore_case: bool = False


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create the rules DataFrame used by the filters. Prefer reading large lists from a table."""
    schema = "verdict string, pattern string, priority int, ignore_case boolean"
    return spark.createDataFrame(list(rules), schema)


def judge_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``pattern`` (or null) and ``verdict`` to each row.

    The verdict is ``default`` if no rule matches. A rule without a pattern, or with a verdict other
    than ``allow`` or ``block``, raises an error. A null ``priority`` or ``ignore_case`` falls back
    to its default, and rules are deduplicated.
    """
    return unpack_rows(
        _with_best_rule(pages, rules, url),
        "host",
        "path",
        pattern=col("winner.pattern"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Return the rows that :func:`judge_urls` allows, unchanged."""
    is_allowed = coalesce("winner.verdict", lit(default)) == ALLOW
    return unpack_rows(_with_best_rule(pages, rules, url).where(is_allowed))


def index_rules(rules: DataFrame, addresses: DataFrame) -> SizedFrame:
    """Index each rule by its ``token`` found in the fewest addresses, and add its ``regex``."""
    pattern = col("pattern")
    verdict = col("verdict")
    is_valid = coalesce(verdict.isin(ALLOW, BLOCK) & (pattern != ""), lit(False))
    token = explode_outer(
        array_union(
            _extract_complete_tokens(lower_ascii(pattern)), lit([_MATCH_ALL_TOKEN])
        )
    )
    with_defaults = rules.select(*Rule._fields).fillna(Rule._field_defaults)
    candidates = materialize(
        with_defaults.withColumn("token", token), faulty=count_if(~is_valid)
    )
    if candidates.metrics["faulty"]:
        raise ValueError(
            f"every rule needs a pattern and the verdict {ALLOW} or {BLOCK}"
        )

    rule_tokens = candidates.view(
        lambda df: df.groupBy("token").agg(count("*").alias("rules"))
    )
    token_counts = rule_tokens.view(
        lambda tokens: tokens.join(
            lookup_join(_explode_tokens(addresses), rule_tokens, ["token"])
            .groupBy("token")
            .count(),
            "token",
            "left",
        )
    )
    token_rank = struct(zeroifnull("count"), "rules", -length("token"), "token")
    return materialize(
        lookup_join(candidates.frame, token_counts, ["token"], row_counts="rules")
        .groupBy(*Rule._fields)
        .agg(F.min(token_rank)["token"].alias("token"))
        .withColumn("regex", _pattern_to_regex(pattern, col("ignore_case")))
    )


def _parse_urls(pages: DataFrame, url: str) -> DataFrame:
    """Pack the rows and add ``host``, ``path`` and the ``address`` used for pattern matching."""
    full_url = coalesce(text_column(url), lit(""))
    host, path, query = (
        regexp_extract(full_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    rows = pack_rows(pages, host=lower_ascii(host), path=path, query=query)
    return rows.withColumn("address", concat("host", "path", "query"))


def _with_best_rule(pages: DataFrame, rules: DataFrame, url: str) -> DataFrame:
    """Return the :func:`_parse_urls` rows with the best matching rule, or null, in ``winner``."""
    rows = _parse_urls(pages, url)
    addresses = rows.select("address")
    rank = struct("priority", length("pattern").alias("length"), "verdict", "pattern")
    index = index_rules(rules, addresses).select("token", "regex", rank.alias("rank"))
    if index.fits_broadcast:
        return rows.withColumn("winner", _best_rule_by_broadcast(index.frame))
    is_match = rlike("address", col("regex"))
    matches = lookup_join(
        _explode_tokens(addresses), index, ["token"], only_if=[is_match]
    )
    best_rules = materialize(
        matches.groupBy("address").agg(F.max("rank").alias("winner"))
    )
    return lookup_join(rows, best_rules, ["address"], "left")


def _best_rule_by_broadcast(index: DataFrame) -> Column:
    """Find the best matching rule for ``address`` using a broadcast copy of the index."""
    by_token = defaultdict(list)
    for token, regex, rank in index.collect():
        by_token[token].append((regex, tuple(rank)))
    broadcast_index = index.sparkSession.sparkContext.broadcast(dict(by_token))
    rank_type = index.schema["rank"].dataType.toNullable()

    @arrow_udf(rank_type)
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rule_index = broadcast_index.value
        compile_regex = cache(partial(re.compile, flags=re.ASCII))

        def find_best_rule(address: str) -> tuple | None:
            tokens = {
                _MATCH_ALL_TOKEN,
                *map(str.lower, compile_regex(_TOKEN_PATTERN).findall(address)),
            }
            candidates = (
                rule for token in tokens for rule in rule_index.get(token, ())
            )
            matches = (
                rank
                for regex, rank in candidates
                if compile_regex(regex).search(address)
            )
            return max(matches, default=None)

        for addresses in batches:
            yield pa.array(
                map(find_best_rule, addresses.to_pylist()), to_arrow_type(rank_type)
            )

    return match_rules(make_valid_utf8("address"))


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(lower_ascii(col("address")), lit(_TOKEN_PATTERN), 0)
    return addresses.withColumn(
        "token", explode(array_union(tokens, lit([_MATCH_ALL_TOKEN])))
    )


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the pattern's tokens that are not adjacent to a wildcard or an unanchored end."""
    delimiter = f"[^{_TOKEN_CHARS}*]"
    return regexp_extract_all(
        pattern, lit(f"(?<={delimiter})[{_TOKEN_CHARS}]+(?={delimiter})"), 0
    )


def _pattern_to_regex(pattern: Column, ignore_case: Column) -> Column:
    """Convert a pattern to a regular expression that behaves the same in Java and Python.

    Text between two wildcards is matched atomically at its first occurrence to limit backtracking.
    """
    ordered_rewrites = {
        r"[\\.^$+?()\[\]{}|]": r"\\$0",
        "<": f"(?<![{_TOKEN_CHARS}])",
        ">": f"(?![{_TOKEN_CHARS}])",
        r"\*([^*]*)(?=\*)": "(?>*?$1)",
        r"\*": ".*",
        r"^\\\|\\\|": r"^(?:[^/?]*\\.)?",
        r"^\\\|": "^",
        r"\\\|\z": "(?!.)",
    }
    for search_regex, replacement in ordered_rewrites.items():
        pattern = regexp_replace(pattern, search_regex, replacement)
    return concat(when(ignore_case, "(?si)").otherwise("(?s)"), pattern)
