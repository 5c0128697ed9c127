"""DuckDB reference queries for the model-independent parts of the reports."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 3, least(len(words), 1))),
            lambda skipped: array_to_string(words[skipped + 1 : skipped + 4], ' ')
        )) AS shingles
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
    ), held AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS (
        SELECT one.doc_id, other.doc_id AS partner
        FROM held AS one JOIN held AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS partner FROM documents
        UNION
        SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(partner) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPEATED_LINE_REMOVAL = rf"""
    WITH lines AS (
        SELECT doc_id, number, text, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
        FROM (
            SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS number
            FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
        )
    ), repeated AS (
        SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3
    )
    SELECT
        doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
        sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (doc_id = coalesce(keeper, doc_id)), ''))
            AS kept_sha256
    FROM lines LEFT JOIN repeated USING (key) GROUP BY doc_id
"""

# A newline serves as the end-of-text token, since no word can contain one.
UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS}, chr(10))) AS token
        FROM documents JOIN folds USING (doc_id)
    ), counts AS (
        SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
    )
    SELECT
        doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
        (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
        sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
