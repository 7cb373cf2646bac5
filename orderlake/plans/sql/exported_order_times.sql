-- The order export with each time column also read as a time, under its name with "_read" added.
-- uses: exported_orders
SELECT *,
       try_cast(regexp_extract(COLUMNS('^(.*_(?:timestamp|at|date))$'),
                               '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?) *$', 1)
                AS TIMESTAMP) AS '\1_read'
FROM exported_orders
