"""Brute-force DuckDB reference queries for the corpus reports, intended for small tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _lower_ascii_sql(text: str) -> str:
    return f"translate(coalesce({text}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_windows_sql(table: str, key: str, width: str) -> str:
    """Build a query for each n-gram of length ``width`` in a table's ``words``, with its 1-based ``start``."""
    starts = f"range(1, len(words) - {width} + 2)"
    ngrams = f"[array_to_string(words[i : i + {width} - 1], ' ') FOR i IN {starts}]"
    return f"SELECT {key}, {width} AS width, unnest({starts}) AS start, unnest({ngrams}) AS run FROM {table}"


URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id, {_lower_ascii_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start FROM ({_word_windows_sql("texts", "doc_id", "8")}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       len(regexp_extract_all(body, '[^\x20\x09-\x0D]')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
           AND 100 * len(regexp_extract_all(body, '\p{{Lu}}')) <= 40 * word_chars
           AND 2 * len(regexp_extract_all(body, '[\pL\pM]')) >= word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_lower_ascii_sql("text")}, {_TERM_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_lower_ascii_sql("text")}, {_TERM_PATTERN}) AS words FROM benchmark WHERE len(words) > 0
), item_runs AS (
    {_word_windows_sql("items", "item_id", "least(len(words), 10)")}
), text_runs AS (
    {_word_windows_sql("texts, (SELECT DISTINCT width AS n FROM item_runs)", "doc_id", "n")}
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(text_runs.start, text_runs.start + width)) AS position
    FROM text_runs JOIN item_runs USING (run, width)
), found AS (
    SELECT doc_id, count(DISTINCT position) AS n, list_sort(list(DISTINCT item)) AS names FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(names), 0) AS n_items,
       sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_lower_ascii_sql("text")}, {_WORD_PATTERN}) AS words FROM documents WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, run, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run FROM ({_word_windows_sql("texts", "doc_id", "least(len(words), 4)")}))
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there FROM shingles a JOIN shingles b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, there FROM reachable JOIN links ON reached = here
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), repeated AS (
    SELECT doc_id, start FROM ({_word_windows_sql("texts", "doc_id", "20")})
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
), remaining AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY position) AS body
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS position FROM repeated) USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(body, '')) AS kept_sha256
FROM texts LEFT JOIN remaining USING (doc_id)
"""
