-- The premises that differ between the releases.
SELECT uprn, IF(a.row_no IS NULL, 'added', IF(b.row_no IS NULL, 'removed', 'changed')) AS change, [
    test[1] FOR test IN [
        ('postcode', a.postcode IS DISTINCT FROM b.postcode),
        (
            'local_authority_district_ons_code',
            a.local_authority_district_ons_code IS DISTINCT FROM b.local_authority_district_ons_code
        ),
        ('subsidy_control_status', a.subsidy_control_status IS DISTINCT FROM b.subsidy_control_status),
        ('final_coverage_date', a.gis_final_coverage_date IS DISTINCT FROM b.bduk_gis_final_coverage_date),
        ('current_gigabit', a.current_gigabit IS DISTINCT FROM b.current_gigabit),
        ('future_gigabit', a.future_gigabit IS DISTINCT FROM b.future_gigabit),
        ('bduk_gis', a.bduk_gis IS DISTINCT FROM b.bduk_gis),
        ('bduk_vouchers', a.bduk_vouchers IS DISTINCT FROM b.bduk_vouchers),
        ('bduk_hubs', a.bduk_hubs IS DISTINCT FROM b.bduk_hubs)
    ] IF test[2] AND change = 'changed'
] AS changed_columns
FROM $current_2024 a FULL JOIN $current_2025 b USING (uprn)
WHERE change != 'changed' OR len(changed_columns) > 0
