-- uses: stg_funds, stg_fund_managers, stg_fund_metadata, latest_rating
SELECT f.fund_id, f.fund_code, f.fund_name, f.fund_category, f.fund_type, f.inception_date, f.fund_age_years,
       f.expense_ratio, f.expense_ratio_bps, f.minimum_investment, f.aum_millions, f.benchmark_index,
       f.manager_id, m.manager_code, m.full_name AS manager_name, m.years_experience AS manager_experience,
       m.tenure_years AS manager_tenure, m.experience_level, m.specialization AS manager_specialization,
       md.investment_objective, md.risk_rating, md.risk_score, md.dividend_frequency, md.tax_treatment,
       r.overall_rating, r.composite_score, r.analyst_outlook, RUN_TS AS built_at
FROM stg_funds f
LEFT JOIN stg_fund_managers m ON f.manager_id = m.manager_id
LEFT JOIN stg_fund_metadata md ON f.fund_code = md.fund_code
LEFT JOIN latest_rating r ON f.fund_code = r.fund_code
