"""Test drift report parsing with synthetic JSON documents, many of them intentionally malformed."""

import json

from pyspark.sql.functions import to_json

from coppice.operators import profiles
from tests.comparing import assert_rows_equal


def documents(frame, bodies):
    return frame("n int, body string", enumerate(bodies))


def make_drift_report_json(*metrics: str) -> str:
    return '{"data_drift": {"metrics": [' + ", ".join(metrics) + "]}}"


def test_extracts_sections_only_from_strictly_valid_json(frame):
    section = {"a": None, "\N{BLOSSOM}": [2, 1, {"b": 'x"\n'}], "c": 1e-300}
    valid = json.dumps({"data_drift": section})
    invalid = [
        valid + "x",
        valid + valid,
        valid + "]",
        valid + ",1",
        valid[:-1],
        f"[{valid}]",
        None,
        "",
        "null",
    ]
    nonstandard = [
        "{'data_drift': {}}",
        '{"data_drift": {"p": NaN}}',
        '{"data_drift": {},}',
    ]
    no_drift_object = [
        '{"Data_Drift": {}}',
        '{"data_drift": []}',
        '{"data_drift": null}',
        '{"data_drift": "{}"}',
    ]
    bodies = [
        f"\r\n {valid}\n",
        '{"data_drift": {}}',
        *invalid,
        *nonstandard,
        *no_drift_object,
    ]
    sections_df = (
        profiles.extract_drift_sections(documents(frame, bodies), ["n"])
        .dropna()
        .select("n", to_json("section"))
    )
    assert {n: json.loads(text) for n, text in sections_df.collect()} == {
        0: section,
        1: {},
    }
    raw_sections = profiles.extract_drift_sections_json(
        documents(frame, bodies), ["n"]
    ).collect()
    assert {n: json.loads(text) for n, text in raw_sections if text} == {
        0: section,
        1: {},
    }


def test_raw_section_preserves_values_not_representable_as_double_or_utf8(frame):
    section = (
        r'{"huge": 1e999, "tiny": 1e-999, "long": %s, "half": "\ud83d", "text": "}\","}'
        % ("123456789" * 5)
    )
    body = (
        r'{"a": {"data_drift": 1}, "b": "\"data_drift\": {}" , "data\u005fdrift" :%s, "z": []}'
        % section
    )
    assert_rows_equal(
        profiles.extract_drift_sections_json(documents(frame, [body]), []), [(section,)]
    )


def test_type_mismatch_does_not_affect_other_fields(frame):
    body = make_drift_report_json(
        r'{"feature": "\u00e9", "p_value": 1, "hist": {"reference": [1, 2.0, -3, 1e10], "current": []}}',
        "7",
        '{"feature": 7, "p_value": "0.5", "hist": {"reference": [1, "2"], "current": [1.5]}}',
        '{"Feature": "x", "p_value": 2e-3, "hist": {"reference": [1, null], "current": [true]}}',
        '{"p_value": true, "hist": {"reference": [99999999999999999999], "current": "[1]"}}',
        "null",
        '{"hist": {"reference": [[1]], "current": [9007199254740993]}}',
    )
    assert_rows_equal(
        profiles.extract_feature_metrics(
            documents(frame, [body, '{"data_drift": {"metrics": {"a": {}}}}']), []
        ),
        [
            (0, "\N{LATIN SMALL LETTER E WITH ACUTE}", 1.0, [1, 2, -3, 10**10], []),
            (2, None, None, None, None),
            (3, None, 0.002, None, None),
            (4, None, None, None, None),
            (6, None, None, None, [9007199254740993]),
        ],
    )


def test_p_value_at_threshold_is_not_drift(frame):
    bodies = [
        make_drift_report_json('{"p_value": 0.05}'),
        make_drift_report_json(
            '{"p_value": 0}', '{"p_value": 0.9}', '{"p_value": "0.9"}'
        ),
        make_drift_report_json('{"p_value": null}', "0.01"),
        None,
    ]
    assert_rows_equal(
        profiles.count_drifted_profiles(documents(frame, bodies), []), [(4, 2, 1)]
    )


def test_schema_inference_preserves_fields_that_differ_in_case_or_type(frame):
    sections = [
        {"p": 0.5, "P": "high", "mixed": 1, "empty": {}, "a b": [1]},
        {"p": 1, "mixed": {"x": 1}, "none": None},
    ]
    sections_df = profiles.extract_drift_sections(
        documents(frame, [json.dumps({"data_drift": s}) for s in sections]), ["n"]
    )
    first, second = (
        row.section.asDict()
        for row in sorted(profiles.with_inferred_type(sections_df, "section").collect())
    )
    assert first == {
        "a b": [1],
        "empty": "{}",
        "mixed": "1",
        "none": None,
        "p": 0.5,
        "P_": "high",
    }
    assert second == {
        "a b": None,
        "empty": None,
        "mixed": '{"x":1}',
        "none": None,
        "p": 1.0,
        "P_": None,
    }


def test_schema_inference_handles_no_valid_sections(frame):
    sections_df = profiles.extract_drift_sections(documents(frame, ["not json"]), ["n"])
    assert_rows_equal(profiles.with_inferred_type(sections_df, "section"), [(0, None)])
