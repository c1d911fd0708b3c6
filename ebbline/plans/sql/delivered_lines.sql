-- The lines of properly named files. Beside its fields, each line has them read as whole numbers
-- and as dates, with null wherever a field is not one.
SELECT *, line_no <> 1 AND line_text <> '' AS holds_data,
       regexp_extract(file_name, '^([a-z_]+)_[0-9]', 1) AS kind,
       try_strptime(regexp_extract(file_name, '[0-9]{6}'), '%Y%m')::DATE AS file_month,
       string_split(line_text, ',') AS fields,
       [f IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') FOR f IN fields] AS missing,
       [if(regexp_full_match(f, '-?[0-9]{1,18}(\.0)?'), try_cast(f AS DECIMAL(20, 1))::BIGINT, NULL)
        FOR f IN fields] AS numbers,
       [if(regexp_full_match(f, '[0-9]{8}') AND f >= '0001', try_strptime(f, '%Y%m%d')::DATE, NULL)
        FOR f IN fields] AS dates
FROM landing_lines
WHERE regexp_full_match(file_name, '(applog|mbr|goal_misn)_[0-9]{6}_[0-9]+\.csv')
  AND year(file_month) > 0
