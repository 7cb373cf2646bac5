WITH lines AS (
    SELECT file_name, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM customer_csv_lines
), matched AS (
    SELECT *,
           CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END || ',' AS body,
           regexp_extract_all(body, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM lines
), split AS (
    SELECT *,
           CASE WHEN array_to_string(written, ',') || ',' = body THEN
               [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '') FOR f IN written]
           END AS fields
    FROM matched
), records AS (
    SELECT r.file_name, r.line_no, h.fields AS names,
           coalesce(len(r.fields) <> len(h.fields), true) AS malformed,
           CASE WHEN NOT malformed THEN r.fields END AS cells
    FROM split r
    JOIN split h ON h.file_name = r.file_name AND h.is_header
    WHERE NOT r.is_header AND r.line_text <> ''
)
SELECT file_name, line_no,
       cells[list_position(names, 'customer_id')] AS customer_id,
       cells[list_position(names, 'customer_unique_id')] AS customer_unique_id,
       cells[list_position(names, 'customer_zip_code_prefix')] AS customer_zip_code_prefix,
       cells[list_position(names, 'customer_city')] AS customer_city,
       cells[list_position(names, 'customer_state')] AS customer_state,
       malformed
FROM records
