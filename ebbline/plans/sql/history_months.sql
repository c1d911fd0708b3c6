-- The months on record.
SELECT unnest(generate_series(DATE '2020-01-01', DATE '2021-03-01', INTERVAL 1 MONTH))::DATE
           AS month
