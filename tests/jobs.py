"""The library jobs that have a reference SQL statement, by statement name."""

from innkeep.plans import audits, billing, ingest, integrity, payroll, reports

JOBS_WITH_SQL = {
    "room_charge": billing.room_charge_job,
    "room_charge_float32": billing.room_charge_float32_job,
    "parking_charge": billing.parking_charge_job,
    "dining_charge": billing.dining_charge_job,
    "booking_total": billing.booking_total_job,
    "applied_discount": billing.applied_discount_job,
    "checkout_bill": reports.checkout_bill_job,
    "guest_history": reports.guest_history_job,
    "staff_salaries": reports.staff_salaries_job,
    "period_revenue": reports.period_revenue_job,
    "big_spenders": reports.big_spenders_job,
    "period_guests": reports.period_guests_job,
    "parking_and_dining_guests": reports.parking_and_dining_guests_job,
    "monthly_revenue_by_hotel": reports.monthly_revenue_by_hotel_job,
    "monthly_guests_by_hotel": reports.monthly_guests_by_hotel_job,
    "revenue_boundary_stays": reports.revenue_boundary_stays_job,
    "guest_lifetime_spend": reports.guest_lifetime_spend_job,
    "extras_uptake_by_hotel_month": reports.extras_uptake_by_hotel_month_job,
    "promotion_usage": reports.promotion_usage_job,
    "discount_code_usage": reports.discount_code_usage_job,
    "guest_namesakes": reports.guest_namesakes_job,
    "reception_pay": payroll.reception_pay_job,
    "cleaning_pay": payroll.cleaning_pay_job,
    "monthly_payroll": payroll.monthly_payroll_job,
    "receptionist_monthly_shifts": payroll.receptionist_monthly_shifts_job,
    "cleaner_daily_workload": payroll.cleaner_daily_workload_job,
    "cleaning_overload": payroll.cleaning_overload_job,
    "reception_double_shifts": payroll.reception_double_shifts_job,
    "receptionist_shifts": payroll.receptionist_shifts_job,
    "rooms_cleaned_per_day": payroll.rooms_cleaned_per_day_job,
    "manager_team_payroll": payroll.manager_team_payroll_job,
    "role_name_drift": payroll.role_name_drift_job,
    "month_end_salary_reset": payroll.month_end_salary_reset_job,
    "room_conflicts": audits.room_conflicts_job,
    "room_conflict_pairs": audits.room_conflict_pairs_job,
    "overlap_groups_by_room": audits.overlap_groups_by_room_job,
    "over_capacity": audits.over_capacity_job,
    "parking_conflicts": audits.parking_conflicts_job,
    "parking_conflicts_endpoint": audits.parking_conflicts_endpoint_job,
    "table_conflicts": audits.table_conflicts_job,
    "duplicate_deliveries": audits.duplicate_deliveries_job,
    "late_requests": audits.late_requests_job,
    "check_not_null": integrity.check_not_null_job,
    "check_unique": integrity.check_unique_job,
    "check_rows": integrity.check_rows_job,
    "check_domain": integrity.check_domain_job,
    "check_type_bounds": integrity.check_type_bounds_job,
    "check_foreign_keys": integrity.check_foreign_keys_job,
    "integrity_audit": integrity.integrity_audit_job,
    "parse_sitting_time": ingest.parse_sitting_time_job,
    "ingest_raw_tables": ingest.ingest_raw_tables_job,
    "guest_stay_gaps": reports.guest_stay_gaps_job,
    "guest_cohort_retention": reports.guest_cohort_retention_job,
    "booking_lead_time_by_hotel_month": reports.booking_lead_time_by_hotel_month_job,
    "room_revenue_per_available_night": reports.room_revenue_per_available_night_job,
    "substitute_coverage": payroll.substitute_coverage_job,
    "staff_hours_by_hotel_month": payroll.staff_hours_by_hotel_month_job,
}
