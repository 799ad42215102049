-- Every order is played through for each set of filters that documents fail.
WITH texts AS (
    SELECT doc_id,
           coalesce(source, '') AS part,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           EXISTS (FROM labels l WHERE l.doc_id = t.doc_id AND quality = 1) AS is_good,
           EXISTS (FROM labels l WHERE l.doc_id = t.doc_id AND toxic = 1) AS is_toxic
    FROM texts t
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), played AS (
    SELECT *,
           filter_order[step] AS letter,
           coalesce(min(step) FILTER (contains(failed, filter_order[step]))
                    OVER (PARTITION BY filter_order, failed), 6) AS goes_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
), counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
           sum(if(goes_at > step, n, 0))::BIGINT AS kept,
           sum(if(goes_at = step, n, 0))::BIGINT AS removed,
           sum(if(goes_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(goes_at = step AND is_good, n, 0))::BIGINT AS good_lost,
           sum(if(goes_at = step AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM played
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
