-- uses: all_links
WITH keyed AS (SELECT *, string_split(link_key, ':') AS piece FROM all_links)
SELECT link_key, source_device_key, target_device_key, scope, status
FROM keyed l
WHERE NOT EXISTS (
    SELECT 1 FROM keyed other
    WHERE l.scope = 'inter_data_center' AND other.scope = l.scope AND l.piece[1] > l.piece[2]
      AND other.piece[1] = l.piece[2] AND other.piece[2] = l.piece[1]
)
