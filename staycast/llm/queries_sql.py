"""DuckDB reference implementations of the `queries` that can be expressed in SQL, used in tests."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
    WITH items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size, unnest(list_transform(range(1, len(words) - size + 2),
               lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
        FROM items WHERE size > 0 AND item_id IS NOT NULL),
    texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    places AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
              FROM texts)),
    stretches AS (
        SELECT doc_id, place, size, array_to_string(ahead[1:size], ' ') AS phrase
        FROM places, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
        FROM stretches JOIN windows USING (size, phrase))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(hit) > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
