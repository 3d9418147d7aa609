-- uses: cur_funds, cur_fund_managers
SELECT f.fund_id, f.fund_code, f.fund_name, f.fund_category, f.inception_date,
       m.first_name || ' ' || m.last_name AS manager_name
FROM cur_funds f LEFT JOIN cur_fund_managers m ON f.manager_id = m.manager_id
WHERE f.is_active
ORDER BY f.fund_id
