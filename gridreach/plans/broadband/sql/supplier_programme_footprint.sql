-- Each supplier's premises in each programme.
WITH awards AS (
    SELECT postcode, current_gigabit, unnest(['gis', 'vouchers', 'superfast', 'hubs']) AS programme,
        lower(trim(unnest(list_value(*COLUMNS('_supplier'))), ' ')) AS supplier,
        unnest(list_value(*COLUMNS('_contract_name'))) AS contract
    FROM $current_2025
)
SELECT programme, supplier, count(*) AS premises, count(*) FILTER (current_gigabit) AS gigabit_premises,
    count(DISTINCT postcode) AS postcodes, count(DISTINCT contract) AS contracts,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY programme) AS share_pct
FROM awards
WHERE supplier != ''
GROUP BY programme, supplier
