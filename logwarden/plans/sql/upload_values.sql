-- The records of accepted uploads as maps from column name to text, with any fault.
-- uses: check_file_columns, upload_records
SELECT *, CASE WHEN NOT complete THEN 'field_count'
               WHEN kind = 'log' AND cell['timestamp'] IS NOT NULL AND moment IS NULL
                   THEN 'bad_timestamp' END AS reason
FROM (
    SELECT f.file_id, kind, r.record_no, len(r.fields) = len(h.fields) AS complete,
           map(h.fields, list_resize([nullif(v, '') FOR v IN r.fields], len(h.fields))) AS cell,
           if(strftime(try_strptime(cell['timestamp'], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                  = cell['timestamp'] AND cell['timestamp'] >= '0001',
              try_cast(cell['timestamp'] AS TIMESTAMP), NULL) AS moment
    FROM check_file_columns f
    JOIN upload_records h ON h.file_id = f.file_id AND h.record_no = 0
    JOIN upload_records r ON r.file_id = f.file_id AND r.record_no > 0
    WHERE accepted AND kind IN ('log', 'profiles')
)
