-- The five fields of each well-formed line, unquoted, each also read as a day and as a number.
WITH lines AS (
    SELECT 'calls' AS kind, * FROM calls_csv UNION ALL SELECT 'cease', * FROM cease_csv
), split AS (
    SELECT kind, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}')
), unquoted AS (
    SELECT kind, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields FROM split
), nulled AS (
    SELECT kind,
           [if(f IN ('', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', 'NaN', 'nan'), NULL, f)
            FOR f IN fields] AS texts
    FROM unquoted
)
SELECT kind, texts,
       [if(regexp_full_match(f, '\d{4}-\d\d-\d\d') AND f >= '0001', try_cast(f AS DATE), NULL)
        FOR f IN texts] AS dates,
       [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
        FOR f IN texts] AS numbers
FROM nulled
