WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
           list_slice(string_split(filter_order, ''), 1, step - 1) AS earlier
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic,
           list_where(['A', 'B', 'C', 'D', 'E'], [
               len(words) < 50,
               100 * len(list_distinct(words)) < 65 * len(words),
               100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body),
               regexp_matches(body, '[#$%&*|]'),
               doc_id > min(doc_id) OVER (PARTITION BY body)
           ]) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone FROM judged, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = [letter]) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM fates
GROUP BY part, filter_order, step, letter
