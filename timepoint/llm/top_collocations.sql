WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), places AS (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase FROM places)
    WHERE phrase IS NOT NULL
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS front, array_to_string(words[k + 1:], ' ') AS back
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest([1, 2]) AS k FROM counts WHERE f >= 10)
    WHERE k < len(words)
), scored AS (
    SELECT c.lang, c.phrase, a, front.f AS l, back.f AS r,
           CAST(1000000::HUGEINT * a * a // (front.f::HUGEINT * back.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counts front ON front.lang = c.lang AND front.phrase = c.front
    JOIN counts back ON back.lang = c.lang AND back.phrase = c.back
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), parts AS (
    SELECT lang, phrase, max(a) AS within_longer
    FROM (SELECT lang, unnest([front, back]) AS phrase, a FROM cuts)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
LEFT JOIN parts USING (lang, phrase)
JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE 100 * coalesce(within_longer, 0) < 50 * a
QUALIFY rank <= 2000
