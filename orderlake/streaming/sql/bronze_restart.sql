-- uses: message_loads
SELECT run_no, "partition",
       count(*) FILTER (load_no = run_no) AS rows_added,
       count(*) FILTER (load_no <= run_no) AS rows_stored,
       count(DISTINCT "offset") FILTER (load_no <= run_no) AS distinct_offsets,
       max("offset") FILTER (load_no <= run_no) AS last_offset
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM message_loads)
GROUP BY run_no, "partition"
