"""Hand-worked expectations on the small fixture."""

from decimal import Decimal

import pytest

from hemoflow.operators import changes, marts, quality, results, staging
from tests.fixtures import golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_staging_filters(t):
    assert ids(staging.stg_users(t.users), "user_id") == [1, 3, 4]
    assert ids(staging.stg_blood_tests(t.blood_tests), "test_id") == [10, 11, 12, 13, 20, 30, 31]


def test_value_display(t):
    shown = {r.biomarker_id: r.value_display
             for r in staging.stg_biomarkers(t.biomarkers).collect()}
    assert shown[100] == "90.00" and shown[101] == "" and shown[104] == "<13.50"
    assert shown[108] == ">"
    with_text = {r.biomarker_id: r.value_display
                 for r in staging.value_display_with_text(t.biomarkers).collect()}
    assert with_text[101] == "Hemolyzed" and with_text[108] == "Trace"
    assert with_text[100] == "90.00" and with_text[104] == "<13.50"


def test_joined_results_and_status(t):
    rows = results.enriched_results(t).collect()
    assert sorted(r.biomarker_id for r in rows) == [100, 101, 102, 103, 104, 108]
    status = {r.biomarker_id: r.result_status for r in rows}
    assert status[102] == "Above Normal" and status[104] == "Below Normal"
    assert {status[i] for i in (100, 101, 103, 108)} == {"Normal"}
    published = results.int_biomarker_results(t)
    assert "biomarker_id" not in published.columns and published.count() == 6


def test_charting_view_keeps_every_status(t):
    got = results.enriched_results(t, any_status=True).collect()
    assert sorted(r.biomarker_id for r in got) == [100, 101, 102, 103, 104, 105, 108]
    assert results.biomarker_trends(t).count() == 7


def test_user_latest_tests(t):
    got = {r.user_id: r.test_id for r in results.user_latest_tests(t.blood_tests).collect()}
    assert got == {1: 14, 2: 20, 3: 32}


def test_trends(t):
    rows = marts.mart_biomarker_trends(t).collect()
    glucose = sorted(((r.value_numeric, r.previous_value, r.change_from_previous, r.test_sequence)
                      for r in rows if r.user_id == 1 and r.biomarker_type_id == 15),
                     key=lambda x: -x[3])
    d = Decimal
    assert glucose == [(d("90.00"), None, None, 3), (d("110.00"), d("90.00"), d("20.00"), 2),
                       (d("5.50"), d("110.00"), d("-104.50"), 1)]
    hb = [(r.value_numeric, r.previous_value, r.test_sequence)
          for r in rows if r.user_id == 1 and r.biomarker_type_id == 1]
    assert hb == [(d("13.50"), None, 1)]
    assert {r.user_id for r in rows} == {1}


def test_statistics(t):
    rows = {(r.user_id, r.biomarker_type_id, r.unit): r
            for r in marts.mart_biomarker_statistics(t).collect()}
    assert set(rows) == {(1, 15, "mg/dL"), (1, 15, "mmol/L"), (1, 1, "g/dL")}
    g = rows[(1, 15, "mg/dL")]
    assert (g.measurement_count, g.min_value, g.max_value) == (2, Decimal("90.00"),
                                                              Decimal("110.00"))
    assert g.avg_value == pytest.approx(100.0)
    assert g.std_deviation == pytest.approx(14.142136, rel=1e-6)
    assert rows[(1, 15, "mmol/L")].std_deviation is None
    assert rows[(1, 1, "g/dL")].avg_value == pytest.approx(13.5)


def test_summary(t):
    rows = {r.user_id: (r.total_tests, str(r.latest_test_date), r.unique_biomarkers_tracked,
                        r.abnormal_results_count)
            for r in marts.mart_user_health_summary(t).collect()}
    assert rows == {1: (4, "2024-03-01", 2, 2), 3: (1, "2024-01-20", 1, 0)}


def test_result_codes(t):
    assert quality.check_result_codes(t.biomarkers).count() == 0
    strict = quality.check_result_codes(t.biomarkers, strict=True).collect()
    assert [(r.biomarker_id, r.bad_value) for r in strict] == [(108, "high")]


def test_cascade_delete_user(t):
    state = {n: t.table(n) for n in ("users", "blood_tests", "biomarkers")}
    keys = t.spark.createDataFrame([(1,)], "user_id bigint")
    out = changes.cascade_delete(state, "users", keys)
    assert ids(out["users"], "user_id") == [2, 3, 4]
    assert ids(out["blood_tests"], "test_id") == [20, 30, 31, 32]
    assert ids(out["biomarkers"], "biomarker_id") == [107, 108]


def test_restrict_delete(t):
    state = {n: t.table(n) for n in ("biomarker_types", "biomarkers", "biomarker_mappings")}
    with pytest.raises(changes.ConstraintViolation):
        changes.restrict_delete(state, t.spark.createDataFrame([(15,)], "biomarker_type_id bigint"))
    out = changes.restrict_delete(state, t.spark.createDataFrame([(19,)],
                                                                 "biomarker_type_id bigint"))
    assert ids(out["biomarker_types"], "biomarker_type_id") == [1, 15]
