-- uses: int_fund_manager_assignments
SELECT md5(CAST(fund_id AS VARCHAR)) AS fund_key, fund_id, fund_code, fund_name, fund_category, fund_type,
       inception_date, fund_age_years, expense_ratio, expense_ratio_bps, minimum_investment, benchmark_index,
       manager_id, manager_code, manager_name, manager_experience, manager_tenure, experience_level,
       manager_specialization, investment_objective, risk_rating, risk_score, dividend_frequency, tax_treatment,
       overall_rating, composite_score, analyst_outlook, RUN_TS AS built_at
FROM int_fund_manager_assignments
