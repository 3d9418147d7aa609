-- One row per element of each market document's indices.
SELECT date, e.index_name, e.ticker, e.value, e.change_percent, e.note,
       file_name AS source_file_name, file_modified_at AS file_last_modified_timestamp,
       file_modified_at AS load_timestamp, pos AS element_position
FROM (SELECT date, unnest(indices) AS e, generate_subscripts(indices, 1) AS pos, file_name, file_modified_at
      FROM market_feed)
