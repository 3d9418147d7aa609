-- uses: cur_investors
SELECT investor_id, TITLE(first_name) AS first_name, TITLE(last_name) AS last_name,
       trim(first_name) || ' ' || trim(last_name) AS full_name, lower(trim(email)) AS email, phone,
       date_of_birth, CAST(year(AS_OF) - year(date_of_birth) AS INTEGER) AS age, registration_date,
       upper(trim(kyc_status)) AS kyc_status, TITLE(risk_profile) AS risk_profile,
       TITLE(customer_segment) AS customer_segment, trim(address_line1) AS address_line1,
       trim(address_line2) AS address_line2, TITLE(city) AS city, upper(trim(state)) AS state,
       trim(postal_code) AS postal_code, upper(trim(country)) AS country, is_active, created_at, updated_at,
       load_timestamp,
       CASE WHEN date_of_birth IS NULL THEN 'Missing DOB'
            WHEN kyc_status = 'REJECTED' THEN 'KYC Rejected' ELSE 'Valid' END AS data_quality_flag
FROM cur_investors
WHERE investor_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND is_active AND email NOT LIKE '%test%' AND email NOT LIKE '%@example.com'
