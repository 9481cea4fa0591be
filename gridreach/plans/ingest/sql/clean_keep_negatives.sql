-- The readings with plain decimal text as numbers and true text without its placeholders.
SELECT source_file, latitude, longitude,
    IF(regexp_full_match(month_year, '\d{4}-\d\d-\d\d'), TRY_CAST(month_year AS DATE), NULL) AS month_year,
    hour_ref, rnum,
    pci_top1_3uk, rssi_top1_3uk, ssb_idx_top1_3uk, n[1] AS sinr_top1_3uk, n[2] AS rsrp_top1_3uk, n[3] AS rsrq_top1_3uk,
    arfcn_top1_3uk, t[1] AS add_plmn_top1_3uk, n[4] AS mcc_top1_3uk, n[5] AS mnc_top1_3uk, t[2] AS nr_mode_top1_3uk,
    pci_top1_ee, rssi_top1_ee, ssb_idx_top1_ee, sinr_top1_ee, rsrp_top1_ee, rsrq_top1_ee, arfcn_top1_ee,
    t[3] AS add_plmn_top1_ee, mcc_top1_ee, mnc_top1_ee, t[4] AS nr_mode_top1_ee, pci_top1_o2, rssi_top1_o2,
    ssb_idx_top1_o2, n[6] AS sinr_top1_o2, n[7] AS rsrp_top1_o2, n[8] AS rsrq_top1_o2, arfcn_top1_o2,
    t[5] AS add_plmn_top1_o2, n[9] AS mcc_top1_o2, n[10] AS mnc_top1_o2, t[6] AS nr_mode_top1_o2, pci_top1_vf,
    rssi_top1_vf, ssb_idx_top1_vf, n[11] AS sinr_top1_vf, n[12] AS rsrp_top1_vf, n[13] AS rsrq_top1_vf, arfcn_top1_vf,
    t[7] AS add_plmn_top1_vf, mcc_top1_vf, mnc_top1_vf, t[8] AS nr_mode_top1_vf
FROM (
    SELECT *, [
        IF(regexp_full_match(text, '-?\d+(\.\d+)?'), TRY_CAST(text AS DOUBLE), NULL)
        FOR text IN list_value(*COLUMNS('^((sinr|rsr.)_top1_(3uk|o2|vf)|m.c_top1_(3uk|o2))'))
    ] AS n, [
        IF(text IN ('', '-', 'n.a.', 'N/A'), NULL, text) FOR text IN list_value(*COLUMNS('^(add_plmn|nr_mode)'))
    ] AS t
    FROM signal_readings
)
