"""Parsing charge messages, in the clean and the legacy mode."""

from __future__ import annotations

import pytest

from carepay.plans import charges as C
from tests.rows import charge_line, feed, messages


def parse_one(spark, line, legacy=False):
    parser = C.parse_charge_messages_legacy if legacy else C.parse_charge_messages
    return parser(messages(spark, [line])).collect()[0]


@pytest.mark.parametrize("legacy", [False, True])
def test_golden_line(spark, legacy):
    r = parse_one(spark, charge_line(), legacy)
    assert r.reason is None
    assert r._id == "10001_39"
    assert r.drg_code == "39"
    assert r.drg_definition == "EXTRACRANIAL PROCEDURES W/O CC/MCC"
    assert (r.provider_state, r.provider_zip, r.provider_region) == ("AL", "36301", "AL - Dothan")
    assert (r.total_discharges, r.avg_covered_charges, r.avg_total_payments, r.avg_medicare_payments) == (
        91.0,
        32963.07,
        5777.24,
        4763.73,
    )


# (change, field, clean value, legacy value)
CASES = [
    ({"f2": '"ACME, INC"'}, "provider_name", "ACME, INC", "ACME, INC"),
    ({"f2": '"THE ""A"" CLINIC"'}, "provider_name", 'THE "A" CLINIC', "THE A CLINIC"),
    ({"f3": '"1 MAIN ST, BOX 2"'}, "provider_address", "1 MAIN ST, BOX 2", '"1 MAIN ST, BOX 2"'),
    ({"f0": '"700 - FEVER, ACUTE"'}, "_id", "10001_700", '10001_"700'),
    ({"f0": '"700 - FEVER, ACUTE"'}, "drg_definition", "FEVER, ACUTE", 'FEVER, ACUTE"'),
    ({"f0": "701 - NON-ACUTE CARE"}, "drg_definition", "NON-ACUTE CARE", "NON"),
    ({"f0": "039 - X", "f6": "01040"}, "_id", "10001_039", "10001_039"),
    ({"f6": "01040"}, "provider_zip", "01040", "01040"),
    ({"f9": '"$1,234.50"'}, "avg_covered_charges", 1234.5, 0.0),
    ({"f9": "N/A"}, "avg_covered_charges", 0.0, 0.0),
    ({"f9": ""}, "avg_covered_charges", 0.0, 0.0),
    ({"f9": " $12.5 "}, "avg_covered_charges", 12.5, 12.5),
    ({"f9": "$1e3"}, "avg_covered_charges", 0.0, 1000.0),
    ({"f9": "$7d"}, "avg_covered_charges", 0.0, 7.0),
    ({"f0": "\t106 - RENAL EDEMA "}, "drg_code", "106", "106"),
    ({"f0": "\t106 - RENAL EDEMA \t"}, "drg_definition", "RENAL EDEMA", "RENAL EDEMA"),
    ({"f5": "al"}, "provider_state", "al", "al"),
    ({"f2": "NAME WITH TRAILING SPACE "}, "provider_name", "NAME WITH TRAILING SPACE ", "NAME WITH TRAILING SPACE "),
    ({"f4": ""}, "provider_city", None, ""),
    ({"f2": '"NAME" GLUED'}, "provider_name", "NAME GLUED", "NAME GLUED"),
    ({"f2": '"A""B" C'}, "provider_name", 'A"B C', "AB C"),
    ({"f2": 'MID"QU"OTE'}, "provider_name", 'MID"QU"OTE', "MIDQUOTE"),
]


@pytest.mark.parametrize("change,column,clean,legacy", CASES)
def test_edge_values(spark, change, column, clean, legacy):
    line = charge_line(**change)
    assert parse_one(spark, line)[column] == clean
    assert parse_one(spark, line, legacy=True)[column] == legacy


def test_empty_last_field(spark):
    line = charge_line(f11="")
    clean = parse_one(spark, line)
    assert clean.reason is None and clean.avg_medicare_payments == 0.0
    # The legacy splitter drops trailing empty fields, leaving eleven.
    assert parse_one(spark, line, legacy=True).reason == "field_count"


def test_extra_field(spark):
    line = charge_line() + ",EXTRA"
    assert parse_one(spark, line).reason == "field_count"
    legacy = parse_one(spark, line, legacy=True)
    assert legacy.reason is None and legacy._id == "10001_39"


@pytest.mark.parametrize(
    "line,reason",
    [
        (charge_line(f2='"UNCLOSED NAME'), "quotes"),
        (charge_line(f2='"NAME ""OPEN'), "quotes"),
        (",".join(charge_line().split(",")[:11]), "field_count"),
        ("", "field_count"),
        ("   ", "field_count"),
        ('{"drg":"039","provider":"n/a"}', "field_count"),
        (
            "DRG Definition,Provider Id,Provider Name,Provider Street Address,Provider City,Provider State,"
            "Provider Zip Code,Hospital Referral Region Description, Total Discharges , Average Covered Charges ,"
            " Average Total Payments ,Average Medicare Payments",
            "drg",
        ),
        (charge_line(f0="702"), "drg"),
        (charge_line(f0="702 -"), "drg"),
        (charge_line(f0=" - NO CODE"), "drg"),
        (charge_line(f1=""), "provider_id"),
        (charge_line(f0="702", f1=""), "drg"),
    ],
)
def test_reject_reasons(spark, line, reason):
    assert parse_one(spark, line).reason == reason


@pytest.mark.parametrize("line", [charge_line(f0="702"), charge_line(f0="702 -"), ",".join(charge_line().split(",")[:11])])
def test_legacy_rejects(spark, line):
    assert parse_one(spark, line, legacy=True).reason is not None


def test_rejects_plus_accepted_is_everything(spark):
    lines = [charge_line(), charge_line(f1=""), "", charge_line(f2='"X'), charge_line(f0="5 - A")]
    parsed = C.parse_charge_messages(messages(spark, lines))
    assert C.rejects(parsed).count() + C.accepted(parsed).count() == len(lines)
    assert {r.reason for r in C.rejects(parsed).collect()} == {"provider_id", "field_count", "quotes"}


def test_latest_message_wins(spark):
    older = charge_line(f8="1")
    newer = charge_line(f8="2")
    late = charge_line(f8="3")
    # The late message arrives at a higher offset but was published earlier.
    rows = [
        ("east", 0, 0, 0, older),
        ("east", 0, 1, 10, newer),
        ("east", 0, 2, 5, late),
        ("east", 1, 0, 10, newer),
        ("west", 0, 7, 1, charge_line(f1="20002")),
        ("west", 0, 8, 1, "junk"),
    ]
    out = C.current_charges(C.parse_charge_messages(feed(spark, rows))).orderBy("_id").collect()
    assert [(r._id, r.total_discharges) for r in out] == [("10001_39", 2.0), ("20002_39", 91.0)]


def test_tie_on_time_goes_to_topic_then_partition_then_offset(spark):
    rows = [
        ("a", 5, 9, 0, charge_line(f8="1")),
        ("b", 0, 0, 0, charge_line(f8="2")),
        ("b", 1, 0, 0, charge_line(f8="3")),
        ("b", 1, 4, 0, charge_line(f8="4")),
    ]
    out = C.current_charges(C.parse_charge_messages(feed(spark, rows))).collect()
    assert [r.total_discharges for r in out] == [4.0]


def test_key_versions(spark):
    rows = [
        ("east", 0, 0, 0, charge_line(f8="1")),
        ("east", 0, 1, 3, charge_line(f8="1")),
        ("east", 0, 2, 9, charge_line(f8="2")),
        ("east", 0, 3, 20, charge_line(f1="")),
    ]
    out = C.charge_key_versions(C.parse_charge_messages(feed(spark, rows))).collect()
    assert len(out) == 1
    assert (out[0].messages, out[0].versions) == (3, 2)
    assert out[0].last_published_at > out[0].first_published_at
