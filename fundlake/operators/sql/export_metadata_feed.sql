-- uses: stg_fund_metadata
SELECT 'fund-metadata/fund_attributes.csv' AS file_name, count(*) AS row_count, 'written' AS status
FROM stg_fund_metadata
