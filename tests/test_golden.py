"""Exact rows of the views and reports on the hand-made database."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from claimwise.operators import reports, views
from tests.fixture import golden_tables

EXPECTED = {
    "out_of_pocket": (views.out_of_pocket, [(1, D("300"), D("220"), D("80")), (3, D("70"), D("40"), D("30"))]),
    "partially_covered": (views.partially_covered, [(D("170"), 2, D("200")), (D("75"), 4, D("60"))]),
    "per_service": (views.per_service, [(1, "lab", "finished"), (2, "lab", "pending"), (2, "lab", "finished"),
                                        (2, "surgery", "rejected"), (3, "lab", "rejected"),
                                        (3, "lab", "rejected"), (4, "xray", "rejected"), (6, "lab", "pending")]),
    "patient_claims_summary": (views.patient_claims_summary, [
        (1, "Eyla", 3, D("400"), D("220"), D("240"), 66.67), (2, "eymen", 0, D("260"), None, None, None),
        (3, "Mara", 1, D("70"), D("40"), D("60"), 200.0)]),
    "repeatedly_rejected_patients": (reports.repeatedly_rejected_patients, [(2, "eymen", "Kaya", 3)]),
    "top_out_of_pocket": (reports.top_out_of_pocket, [(1, D("80")), (3, D("30"))]),
    "top_insurer": (reports.top_insurer, [("Acme", D("260"))]),
    "monthly_revenue": (reports.monthly_revenue, [(D("70"), "01"), (D("300"), "08"), (D("300"), "09"),
                                                  (D("70"), "12")]),
    "rejected_services": (reports.rejected_services, [(4, "surgery", "not covered"), (5, "lab", "duplicate"),
                                                      (5, "lab", None), (6, "xray", "duplicate")]),
    "top_rejection_reasons": (reports.top_rejection_reasons, [
        ("Borealis", "lab", "duplicate", 1, 1), ("Borealis", "lab", None, 1, 1),
        ("Acme", "surgery", "not covered", 1, 1), ("Borealis", "xray", "duplicate", 1, 1)]),
    "most_rejected_service_types": (reports.most_rejected_service_types,
                                    [("lab", 2, 1), ("surgery", 1, 2), ("xray", 1, 2)]),
    "delay_by_coverage": (reports.delay_by_coverage, [(4.0, 6.0)]),
    "insurer_response_time": (reports.insurer_response_time, [("Acme", 5), ("Borealis", 9)]),
    "frequent_claimants": (reports.frequent_claimants, [(2, 4)]),
    "claim_status_counts": (reports.claim_status_counts,
                            [("approved", 3), ("partially approved", 1), ("rejected", 2)]),
    "finished_claims": (reports.finished_claims, [(1, 1)]),
    "patient_demographics": (reports.patient_demographics,
                             [(1, "females", "Kenya"), (1, "males", "Kenya"), (2, "females", "Peru")]),
    "top_demographic": (reports.top_demographic, [(4, "M", "Kenya")]),
    "hospital_claim_volume": (reports.hospital_claim_volume,
                              [("North", 3), ("South", 3), ("East", 2), ("West", 0)]),
    "premium_loss_ratio": (reports.premium_loss_ratio, [
        (1, D("80"), "monthly", D("200"), 2.5), (2, D("0"), "monthly", D("210"), None),
        (2, D("90"), "monthly", D("210"), 2.33)]),
    "insurer_month_trend": (reports.insurer_month_trend, [
        (1, 10, 3, "Improved"), (2, 2, 25, "Not Improved"), (3, 0, None, "Not Improved")]),
    "costliest_services": (reports.costliest_services, [("surgery", 120.0, 1), ("xray", 67.5, 2),
                                                        ("lab", 55.0, 3)]),
    "fastest_slowest_hospitals": (reports.fastest_slowest_hospitals, [("South", 11 / 3), ("East", 20.0)]),
}

ORDERED = {"top_out_of_pocket", "top_rejection_reasons", "most_rejected_service_types",
           "hospital_claim_volume", "costliest_services"}


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_rows(spark, name):
    fn, expected = EXPECTED[name]
    got = [tuple(r) for r in fn(golden_tables(spark)).collect()]
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_empty_tables_give_one_row_of_nulls_for_delay_by_coverage(spark):
    t = golden_tables(spark)
    t = t.with_table("claims", t.claims.limit(0)).with_table("medical_services", t.medical_services.limit(0))
    assert [tuple(r) for r in reports.delay_by_coverage(t).collect()] == [(None, None)]
    assert reports.out_of_pocket(t).count() == 0
