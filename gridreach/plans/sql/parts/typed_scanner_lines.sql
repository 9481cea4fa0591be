-- The good scanner lines under the declared types.
SELECT file_name, line_no, latitude, longitude, f[3] AS month_year, f[4]::INT AS hour_ref, f[5]::INT AS rnum,
    f[6]::INT AS pci_top1_3uk, f[7]::DOUBLE AS rssi_top1_3uk, f[8]::INT AS ssb_idx_top1_3uk, f[9] AS sinr_top1_3uk,
    f[10] AS rsrp_top1_3uk, f[11] AS rsrq_top1_3uk, f[12]::INT AS arfcn_top1_3uk, f[13] AS add_plmn_top1_3uk,
    f[14] AS mcc_top1_3uk, f[15] AS mnc_top1_3uk, f[16] AS nr_mode_top1_3uk, f[17]::INT AS pci_top1_ee,
    f[18]::DOUBLE AS rssi_top1_ee, f[19]::INT AS ssb_idx_top1_ee, f[20]::DOUBLE AS sinr_top1_ee,
    f[21]::DOUBLE AS rsrp_top1_ee, f[22]::DOUBLE AS rsrq_top1_ee, f[23]::INT AS arfcn_top1_ee,
    f[24] AS add_plmn_top1_ee, f[25]::INT AS mcc_top1_ee, f[26]::INT AS mnc_top1_ee, f[27] AS nr_mode_top1_ee,
    f[28]::INT AS pci_top1_o2, f[29]::DOUBLE AS rssi_top1_o2, f[30]::INT AS ssb_idx_top1_o2, f[31] AS sinr_top1_o2,
    f[32] AS rsrp_top1_o2, f[33] AS rsrq_top1_o2, f[34]::INT AS arfcn_top1_o2, f[35] AS add_plmn_top1_o2,
    f[36] AS mcc_top1_o2, f[37] AS mnc_top1_o2, f[38] AS nr_mode_top1_o2, f[39]::INT AS pci_top1_vf,
    f[40]::DOUBLE AS rssi_top1_vf, f[41]::INT AS ssb_idx_top1_vf, f[42] AS sinr_top1_vf, f[43] AS rsrp_top1_vf,
    f[44] AS rsrq_top1_vf, f[45]::INT AS arfcn_top1_vf, f[46] AS add_plmn_top1_vf, f[47]::INT AS mcc_top1_vf,
    f[48]::INT AS mnc_top1_vf, f[49] AS nr_mode_top1_vf
FROM (SELECT *, fields AS f FROM $checked_scanner_lines WHERE reason IS NULL)
