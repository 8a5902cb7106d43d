-- Every element of every distinct message, with any fault; a bad payload is record 0.
WITH messages AS (
    SELECT DISTINCT message_id, topic, received_at,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'ARRAY', payload, NULL) END
               AS payload
    FROM api_messages
), elements AS (
    SELECT message_id, topic, received_at, unnest(payload -> '$[*]') AS element,
           generate_subscripts(payload -> '$[*]', 1)::INT AS record_no
    FROM messages
), timed AS (
    SELECT *, element ->> '$.timestamp' AS stamp,
           if(stamp >= '0001' AND regexp_full_match(
                  stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?'),
              try_cast(rtrim(stamp, 'Z') AS TIMESTAMP), NULL) AS moment
    FROM elements
)
SELECT *, CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
               WHEN stamp IS NOT NULL AND moment IS NULL THEN 'bad_timestamp' END AS reason
FROM timed
UNION ALL BY NAME
SELECT message_id, 0 AS record_no, 'bad_payload' AS reason FROM messages WHERE payload IS NULL
