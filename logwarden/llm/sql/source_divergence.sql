WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), words AS (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count
    FROM words GROUP BY ALL HAVING count(DISTINCT document) >= 3
), groups AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, lang_count, coalesce(own, 0) AS own
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own FROM words GROUP BY ALL)
        USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, own,
        1 + 1000000000 * (own + 1) // sum(own + 1) OVER whole AS p,
        1 + 1000000000 * (lang_count + 1) // sum(lang_count + 1) OVER whole AS q
    FROM counts WINDOW whole AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS total
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(total, 0)::BIGINT AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang)
    LEFT JOIN sums USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
    FROM shares WHERE own > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
