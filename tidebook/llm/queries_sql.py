"""Straightforward DuckDB SQL reference implementations of selected corpus queries."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_WORDS = (
    "regexp_extract_all("
    + _LOWER.format("coalesce(text, '')")
    + r", '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

LINE_DEDUP = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS core
    FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
          FROM split)
),
shared AS (
    SELECT core, true AS removed FROM lines WHERE core <> ''
    GROUP BY core HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS rest
    FROM lines LEFT JOIN shared USING (core) GROUP BY doc_id
)
SELECT doc_id, if(text <> '', n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       rest AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM items WHERE size > 0)
),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items WHERE size > 0)) AS size
          FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
          FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS = f"""
WITH located AS (
    SELECT page_id,
           {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
ruled AS (
    SELECT *, CASE
        WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
    FROM located
)
SELECT *, if(rule IN ('net/', 'example.com/de/'), 'block', 'allow') AS verdict FROM ruled
"""

BENCHMARK_SEARCH = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_WORDS}) AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
norms AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term,
           floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))) AS w
    FROM counts GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 8 * m))) AS score
    FROM (SELECT item_id, unnest({_WORDS}) AS term FROM benchmark)
    JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10
"""
