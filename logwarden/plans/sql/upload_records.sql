-- Every line of every upload, split into fields; record 0 is the header. Pieces are glued back
-- together wherever a separator stands inside quotes.
WITH pieces AS (
    SELECT file_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT file_id, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS parts
          FROM landing_files)
), opened AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
        PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) % 2 = 0 AS opens
    FROM pieces
), glued AS (
    SELECT file_id, line_no,
           regexp_replace(string_agg(piece, chr(10) ORDER BY place), '\r$', '') AS line
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file_id ORDER BY place) AS line_no
          FROM opened)
    GROUP BY ALL
), cells AS (
    SELECT file_id, record_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT file_id, string_split(line, ',') AS parts,
                 (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS record_no
          FROM glued WHERE line <> '')
), opened_cells AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
        PARTITION BY file_id, record_no ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) % 2 = 0 AS opens
    FROM cells
), quoted AS (
    SELECT file_id, record_no, field_no, string_agg(piece, ',' ORDER BY place) AS field
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file_id, record_no ORDER BY place) field_no
          FROM opened_cells)
    GROUP BY ALL
)
SELECT file_id, record_no,
       list(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) ORDER BY field_no) AS fields
FROM quoted
GROUP BY ALL
