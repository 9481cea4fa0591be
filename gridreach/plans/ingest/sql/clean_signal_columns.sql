-- The readings after the standard rule: junk text is dropped, and what is left is read as a number if it is one.
SELECT source_file, latitude, longitude,
    IF(regexp_full_match(month_year, '\d{4}-\d\d-\d\d'), TRY_CAST(month_year AS DATE), NULL) AS month_year,
    hour_ref, rnum,
    pci_top1_3uk, rssi_top1_3uk, ssb_idx_top1_3uk, n[1] AS sinr_top1_3uk, n[2] AS rsrp_top1_3uk, n[3] AS rsrq_top1_3uk,
    arfcn_top1_3uk, n[4] AS add_plmn_top1_3uk, n[5] AS mcc_top1_3uk, n[6] AS mnc_top1_3uk, n[7] AS nr_mode_top1_3uk,
    pci_top1_ee, rssi_top1_ee, ssb_idx_top1_ee, sinr_top1_ee, rsrp_top1_ee, rsrq_top1_ee, arfcn_top1_ee,
    n[8] AS add_plmn_top1_ee, mcc_top1_ee, mnc_top1_ee, n[9] AS nr_mode_top1_ee, pci_top1_o2, rssi_top1_o2,
    ssb_idx_top1_o2, n[10] AS sinr_top1_o2, n[11] AS rsrp_top1_o2, n[12] AS rsrq_top1_o2, arfcn_top1_o2,
    n[13] AS add_plmn_top1_o2, n[14] AS mcc_top1_o2, n[15] AS mnc_top1_o2, n[16] AS nr_mode_top1_o2, pci_top1_vf,
    rssi_top1_vf, ssb_idx_top1_vf, n[17] AS sinr_top1_vf, n[18] AS rsrp_top1_vf, n[19] AS rsrq_top1_vf, arfcn_top1_vf,
    n[20] AS add_plmn_top1_vf, mcc_top1_vf, mnc_top1_vf, n[21] AS nr_mode_top1_vf
FROM (
    SELECT *, [
        CASE WHEN regexp_matches(text, '-|n\.a\.|/|[A-Z]') THEN NULL
            WHEN regexp_full_match(text, 'nan|\+?\d+(\.\d+)?(e\+?\d+)?') THEN TRY_CAST(text AS DOUBLE) END
        FOR text IN list_value(*COLUMNS('^((sinr|rsr.)_top1_(3uk|o2|vf)|m.c_top1_(3uk|o2)|add_plmn|nr_mode)'))
    ] AS n
    FROM signal_readings
)
