-- Each premises' last row in the 2025 release.
SELECT DISTINCT ON (uprn) * FROM premises_2025 ORDER BY row_no DESC
