"""Rendering charge and payment records as CSV lines and parsing them back
gives the same values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carepay.plans import charges as C
from carepay.plans import payments as P
from tests.rows import messages, payment_fields

# Text with the characters that need quoting, spaces and non-ASCII letters.
TEXT = st.text(alphabet=st.sampled_from(list('ab Z9,"-&ñé—’')), min_size=1, max_size=12).filter(
    lambda s: s.strip(" ") == s and s.strip() != ""
)
CODE = st.text(alphabet="0123456789", min_size=1, max_size=3)
DESCRIPTION = TEXT.filter(lambda s: not s.startswith("-"))
MONEY = st.decimals(min_value=0, max_value=999999, places=2, allow_nan=False, allow_infinity=False)


def csv_field(text: str) -> str:
    if any(c in text for c in ',"') or text.startswith('"'):
        return '"' + text.replace('"', '""') + '"'
    return text


def money_text(value, grouped: bool) -> str:
    return '"${:,.2f}"'.format(value) if grouped else "${:.2f}".format(value)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    code=CODE,
    description=DESCRIPTION,
    texts=st.lists(TEXT, min_size=7, max_size=7),
    money=st.lists(MONEY, min_size=4, max_size=4),
    grouped=st.booleans(),
)
def test_charge_round_trip(spark, code, description, texts, money, grouped):
    provider_id = "".join(c for c in texts[0] if c.isdigit()) or "1"
    fields = [csv_field(code + " - " + description), provider_id] + [csv_field(t) for t in texts[1:]]
    fields += [money_text(m, grouped) for m in money]
    row = C.parse_charge_messages(messages(spark, [",".join(fields)])).collect()[0]
    assert row.reason is None, ",".join(fields)
    assert (row.drg_code, row.drg_definition) == (code, description)
    assert row._id == provider_id + "_" + code
    assert [row.provider_name, row.provider_address, row.provider_city, row.provider_state, row.provider_zip, row.provider_region] == texts[1:]
    assert [row.total_discharges, row.avg_covered_charges, row.avg_total_payments, row.avg_medicare_payments] == [float(m) for m in money]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payer=TEXT, nature=TEXT, specialty=st.one_of(st.just(""), TEXT), amount=MONEY)
def test_payment_round_trip(spark, payer, nature, specialty, amount):
    f = payment_fields()
    f[27] = csv_field(payer)
    f[34] = csv_field(nature)
    f[19] = '""' if specialty == "" else csv_field(specialty)
    f[30] = '"{:,.2f}"'.format(amount)
    row = P.parse_payment_messages(messages(spark, [",".join(f)])).collect()[0]
    assert row.reason is None
    assert (row.payer, row.nature_of_payment, row.physician_specialty, row.amount) == (payer, nature, specialty, float(amount))
