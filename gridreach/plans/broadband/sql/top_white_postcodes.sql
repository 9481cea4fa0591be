-- Each lot's twenty postcodes with the most premises open to subsidy.
SELECT lot_name, (row_number() OVER (PARTITION BY lot_name ORDER BY white_premises DESC, postcode))::INT AS place,
    postcode, white_premises, 100 * white_premises / sum(white_premises) OVER (PARTITION BY lot_name) AS lot_share_pct
FROM (
    SELECT lot_name, postcode, count(DISTINCT uprn) AS white_premises
    FROM subsidy_premises
    WHERE subsidy_control_status = 'Gigabit White' AND uprn IS NOT NULL AND postcode != ''
    GROUP BY ALL
)
QUALIFY place <= 20
