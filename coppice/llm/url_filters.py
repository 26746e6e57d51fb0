"""Apply URL allowlists and blocklists of any size with a sort-merge range join, using only built-in functions.

Host labels are reversed (``www.example.com`` becomes ``com/example/www/``) so that a domain is a prefix of all its
subdomains and of no other host. The first sweep finds each URL's enclosing domains that have rules. The second finds
the rule with the longest matching path prefix within each of those domains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
)

from coppice.llm.corpus import lower_ascii, text_or_empty
from coppice.llm.prefix_sweep import with_prefix_stack
from coppice.operators.skew import salted_join
from coppice.support.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This character cannot appear in a host or a path.
HOST_TERMINATOR = "#"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``page_id`` and a ``url``.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches pages on that host or any subdomain whose path
    starts with the rule's path. The rule with the longest combined host and path takes precedence; ties go to the
    longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at the query or fragment. Both are empty
    if the URL is null or has no ``://``. URLs are never truncated. Every row gets a verdict regardless of its id,
    including duplicate rows. Existing columns with the output names are overwritten and all others are preserved.
    Rules with no host or an unknown verdict are ignored, and rules with no path match every path. Either table may be
    empty.
    """
    url = text_or_empty("url")
    host = lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": host, "path": path}
    )
    best_matches = _match_rules(
        parsed_pages.select("host", "path").distinct(),
        materialize(_normalize_rules(rules), "rules"),
    )
    pages_with_rules = salted_join(
        parsed_pages,
        best_matches,
        ["host", "path"],
        "left",
        spread_by=["page_id", "url"],
    )
    return pages_with_rules.withColumn("verdict", coalesce("verdict", lit(default)))


def reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "/"), lit("/"))


def _canonical_key(domain: Column, path: Column | str) -> Column:
    return concat(domain, lit(HOST_TERMINATOR), path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules with their ``domain``, deduplicated by ``key``."""
    host = lower_ascii(col("host"))
    path = text_or_empty("path")
    valid_rules = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    return valid_rules.groupBy(
        _canonical_key(reverse_host(host), path).alias("key"),
        reverse_host(host).alias("domain"),
        concat(host, path).alias("rule"),
    ).agg(
        when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the most specific ``rule`` and its ``verdict`` for each distinct host and path that matches a rule."""
    keyed_urls = urls.withColumn(
        "key", _canonical_key(reverse_host(col("host")), "path")
    )
    domains = rules.select(col("domain").alias("key")).distinct()
    domain_matches = with_prefix_stack(keyed_urls, domains).select(
        "host", "path", explode("stack.key").alias("domain")
    )
    rekeyed_urls = domain_matches.select(
        "host", "path", _canonical_key(col("domain"), "path").alias("key")
    )
    rule_matches = with_prefix_stack(rekeyed_urls, rules).select(
        "host", "path", inline(F.slice("stack", -1, 1))
    )
    best_match = max_by(
        struct("rule", "verdict"), struct(length("rule"), length("domain"))
    )
    return (
        rule_matches.groupBy("host", "path")
        .agg(best_match.alias("winner"))
        .select("host", "path", "winner.*")
    )
