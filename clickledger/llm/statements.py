"""Reference SQL queries (DuckDB dialect) for validating the output of some corpus jobs.

The queries use brute-force comparisons and assume unique ids, so they only suit small tables.
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, E' \t\f\r' || chr(11)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
hosts AS (SELECT source, count(*) AS host_pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT source, bare, true AS goes
    FROM lines JOIN hosts USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, host_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / host_pages > 0.02
),
cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
           count(*) AS n_lines,
           count(goes) AS n_removed
    FROM lines LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, count(*) OVER onward = 35 AS is_whole, string_agg(word, ' ') OVER onward AS content
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (
    SELECT *, is_whole AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_SHINGLES = """
    SELECT DISTINCT owner, shingle
    FROM (
        SELECT owner, place, size, string_agg(word, ' ') OVER (
            PARTITION BY owner ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM (
            SELECT owner, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                   len(words) AS size
            FROM (SELECT {owner} AS owner, {words} AS words FROM {table})
        )
    )
    WHERE place <= greatest(size - 4, 1)
"""

_ASCII_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
shingles AS ({_SHINGLES.format(owner="doc_id", words=_ASCII_WORDS, table="documents")}),
sizes AS (SELECT owner, count(*) AS size FROM shingles GROUP BY owner),
overlap AS (
    SELECT a.owner AS one, b.owner AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.owner = one JOIN sizes b ON b.owner = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM reached LEFT JOIN sizes ON owner = doc_id
GROUP BY doc_id, size
"""

_PLAIN_WORDS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS ({_SHINGLES.format(owner="doc_id", words=_PLAIN_WORDS, table="documents")}),
items AS ({_SHINGLES.format(owner="item_id", words=_PLAIN_WORDS, table="benchmark")}),
sized AS (SELECT *, count(*) OVER (PARTITION BY owner) AS size FROM items),
matches AS (
    SELECT texts.owner AS doc_id, sized.owner AS item_id, count(*) / size AS containment
    FROM texts JOIN sized USING (shingle)
    GROUP BY texts.owner, sized.owner, size
    HAVING 100 * count(*) >= 75 * size
)
SELECT doc_id,
       count(item_id) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

TOP_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 20
"""
