SELECT * FROM funds WHERE fund_category IS NOT NULL AND fund_category NOT IN ('Equity', 'Debt', 'Hybrid', 'Liquid', 'Gold')
