"""Every job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import pytest

from tessera.plans import reference_sql, reference_sql_names
from tessera.plans import aid_reports as AR
from tessera.plans import catalog as C
from tessera.plans import districts as D
from tessera.plans import orders as O
from tessera.plans import recommend as REC
from tessera.plans import reports as R

from conftest import assert_same_rows, duck

JOBS = {
    "postcode_bridge": D.postcode_bridge,
    "school_register_clean": D.school_register_clean,
    "school_first_load": D.school_first_load,
    "school_latest_upsert": D.school_latest_upsert,
    "school_postcode_parent_check": D.school_postcode_parent_check,
    "school_serial_ids": D.school_serial_ids,
    "school_regime_recode": D.school_regime_recode,
    "district_school_lists": D.district_school_lists,
    "hospital_rollup": D.hospital_rollup,
    "facility_district_codes": D.facility_district_codes,
    "price_change_table": D.price_change_table,
    "processed_orders": O.processed_orders,
    "final_orders": O.final_orders,
    "product_mean_prices": O.product_mean_prices,
    "order_price_describe": O.order_price_describe,
    "top_priced_orders": O.top_priced_orders,
    "returned_orders_report": R.returned_orders_report,
    "payment_method_status": R.payment_method_status,
    "bridge_counts": R.bridge_counts,
    "break_even_ratio": R.break_even_ratio,
    "word_frequency": R.word_frequency,
    "course_language_stats": C.course_language_stats,
    "course_language_having": C.course_language_having,
    "course_title_patterns": C.course_title_patterns,
    "course_rows_by_position": C.course_rows_by_position,
    "aid_city_counts": AR.aid_city_counts,
    "aid_city_sizes": AR.aid_city_sizes,
    "aid_first_seen_cities": AR.aid_first_seen_cities,
    "need_group_totals": AR.need_group_totals,
    "cosine_top_k": REC.cosine_top_k,
    "profile_recommendations": REC.profile_recommendations,
    "skill_gap_courses": REC.skill_gap_courses,
    "skill_gap_courses_filtered": REC.skill_gap_courses_filtered,
    "employee_languages_normalize": REC.employee_languages_normalize,
}


def test_every_statement_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, sf):
    from conftest import sf_dir
    if name not in reference_sql_names():
        pytest.skip("no reference statement")
    root = sf_dir(sf) if sf != "odd" else sf_dir("odd")
    got = JOBS[name](spark, root)
    want = duck(root, reference_sql(name))
    assert_same_rows(got, want)
