-- uses: cur_fund_managers
SELECT manager_id, upper(trim(manager_code)) AS manager_code, TITLE(first_name) AS first_name,
       TITLE(last_name) AS last_name, trim(first_name) || ' ' || trim(last_name) AS full_name,
       lower(trim(email)) AS email, years_experience, trim(education) AS education,
       TITLE(specialization) AS specialization, hire_date,
       CAST(year(AS_OF) - year(hire_date) AS INTEGER) AS tenure_years, is_active, created_at, updated_at,
       load_timestamp,
       CASE WHEN years_experience < 5 THEN 'Junior' WHEN years_experience <= 15 THEN 'Mid-Level'
            WHEN years_experience <= 25 THEN 'Senior' ELSE 'Expert' END AS experience_level,
       CASE WHEN years_experience < 0 OR years_experience > 50 THEN 'Invalid Experience'
            WHEN hire_date > AS_OF THEN 'Future Hire Date'
            WHEN email IS NULL THEN 'Missing Email' ELSE 'Valid' END AS data_quality_flag
FROM cur_fund_managers
WHERE manager_id IS NOT NULL AND manager_code IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND is_active
