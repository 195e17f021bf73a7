"""What corpus queries compute, in plain DuckDB SQL over ``documents``. The tests compare the two.

Where a query also has a learned score, the SQL states its other columns.
"""

WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, {WORDS.format(text="text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
    FROM texts),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

# Reads a boolean column `held_out` beside the documents' own.
UNIGRAM_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({WORDS.format(text=LOWERCASE_TEXT)}, ' ')) AS token FROM documents),
counted AS (
    SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS uses,
           (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
           (SELECT count(DISTINCT token) FROM tokens WHERE NOT held_out) AS vocabulary
    FROM tokens)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (uses > 0) AS n_known, train_tokens,
       sum(log10((uses + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
FROM counted
GROUP BY ALL
"""
