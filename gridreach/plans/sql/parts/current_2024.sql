-- Each premises' last row in the 2024 release.
SELECT DISTINCT ON (uprn) * FROM premises_2024 ORDER BY row_no DESC
