"""Brute-force DuckDB reference implementations of the corpus queries, for the parts expressible in SQL."""

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE doc_id NOT IN ({held_out_ids}) GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT train_tokens FROM totals) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT train_tokens + vocabulary + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS phrase
    FROM texts
), starts AS (
    SELECT *, phrase IS NOT NULL AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs FROM words
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_LOWERCASE_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
