import random

from coppice.llm.prefix_sweep import with_prefix_stack
from coppice.llm.queries import URL_RULES
from coppice.llm.url_filters import apply_url_rules
from tests.comparing import assert_rows_equal
from tests.llm.inventing import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_sweep_finds_all_prefixes_across_range_partitions_with_hot_key(frame):
    rng = random.Random(0)
    prefixes = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(1, 5))) for _ in range(25)}
    )
    keys = ["".join(rng.choices("ab😀�", k=rng.randint(0, 7))) for _ in range(1500)] + [
        f"{prefixes[3]}a"
    ] * 700
    keys_df = frame("n int, key string", enumerate(keys))
    result_df = with_prefix_stack(keys_df, frame("key string", zip(prefixes))).select(
        "n", "stack.key"
    )
    assert_rows_equal(
        result_df,
        [(n, [p for p in prefixes if key.startswith(p)]) for n, key in enumerate(keys)],
    )


def test_resolves_host_path_and_rule_for_edge_case_urls(frame):
    long_path = "/es/" + "x" * 100_000
    expected = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "a://net/fr/b://com/\n": ("net", "/fr/b://com/\n", "net/fr/", "block"),
        f"://É.NET{long_path}": ("É.net", long_path, "net/es/", "block"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        frame(
            PAGES_SCHEMA,
            [(page_id, url) for url in expected for page_id in (1, 1, None)],
        )
    )
    result_df = apply_url_rules(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS stack"),
        frame(RULES_SCHEMA, URL_RULES),
    )
    actual_df = result_df.select("url", "host", "path", "rule", "verdict", "stack")
    assert_rows_equal(
        actual_df, [(url, *outcome, 3) for url, outcome in expected.items()] * 3
    )


def test_nested_rules_match_brute_force(frame):
    rng = random.Random(1)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    def find_best_match(host, path):
        matching_rules = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        ranked = sorted(
            (len(h + p), len(h), v == "block", h + p, v) for v, h, p in matching_rules
        )
        return ranked[-1][3:] if ranked else (None, "review")

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(150)]
    rules += [("allow", "a", "/"), ("block", "a", "/")]
    invalid_rules = [
        (None, "a", "/xx"),
        ("maybe", "a", "/xy"),
        ("block", None, "/"),
        ("block", "", "/"),
    ]
    raw_rules = [(verdict, host.upper(), path or None) for verdict, host, path in rules]
    addresses = (
        [generate_address() for _ in range(1000)] + [("b.a", "/x")] * 500 + [("c", "/")]
    )
    pages_df = frame(
        PAGES_SCHEMA,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(addresses)],
    )
    result_df = apply_url_rules(
        pages_df, frame(RULES_SCHEMA, raw_rules + invalid_rules), default="review"
    )
    assert_rows_equal(
        result_df.select("page_id", "rule", "verdict"),
        [(n, *find_best_match(*address)) for n, address in enumerate(addresses)],
    )


def test_handles_empty_pages_and_empty_rules(frame):
    assert (
        apply_url_rules(
            frame(PAGES_SCHEMA, []), frame(RULES_SCHEMA, URL_RULES)
        ).collect()
        == []
    )
    no_rules_df = apply_url_rules(
        frame(PAGES_SCHEMA, [(1, "x://a/b")]), frame(RULES_SCHEMA, [])
    )
    assert_rows_equal(no_rules_df, [("a", "/b", 1, "x://a/b", None, "allow")])
