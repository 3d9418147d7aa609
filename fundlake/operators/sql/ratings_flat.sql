-- One row per element of each ratings document.
SELECT report_date, vendor, e.fund_code, e.fund_name, e.overall_rating, e.risk_score, e.return_score,
       e.expense_score, e.category_rank, e.analyst_outlook,
       file_name AS source_file_name, file_modified_at AS file_last_modified_timestamp,
       file_modified_at AS load_timestamp, pos AS element_position
FROM (SELECT report_date, vendor, unnest(ratings) AS e, generate_subscripts(ratings, 1) AS pos, file_name,
             file_modified_at
      FROM ratings_feed)
