"""DuckDB reference queries for the parts of the corpus plans expressible in SQL. Tests compare them with the plans."""

_WORDS_SQL = r"coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), [])"

REPEATED_PASSAGE_REMOVAL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

# Computes the prefix trie nodes from a ``dialogues`` table with columns ``conv_id`` and ``turns`` (an ordered list).
DIALOGUE_TRIE_SQL = """
members AS (
    SELECT conv_id, depth, turns[:depth] AS prefix, depth = len(turns) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM dialogues)
),
nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
    FROM members GROUP BY prefix, depth
),
children AS (SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1),
subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children IS NULL) AS n_leaves,
        sum((n_convs - 1) * coalesce(length(prefix[-1].text), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN children USING (prefix)) GROUP BY 1
)
SELECT nodes.conv_id, nodes.depth, parents.conv_id AS parent_conv_id, nodes.n_convs,
    coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, nodes.ends_sha256
FROM nodes JOIN subtrees USING (prefix) LEFT JOIN children USING (prefix)
    LEFT JOIN nodes AS parents ON parents.depth = nodes.depth - 1 AND parents.prefix = nodes.prefix[:nodes.depth - 1]
"""

ORDERED_TURNS_SQL = """
SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
FROM (SELECT *, {'role': coalesce(role, ''), 'text': coalesce(text, '')} AS said FROM conversations) GROUP BY conv_id
"""

SHARED_CONVERSATION_PREFIXES = (
    f"WITH dialogues AS ({ORDERED_TURNS_SQL}), {DIALOGUE_TRIE_SQL}"
)

# Covers the columns of ``document_licenses`` up to and including ``base_labels``.
COMMON_LICENSE_NAMES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
ahead AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next_four || ' ' AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')
),
places AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(words, phrase || ' '))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

# Covers the integer columns of ``whitened_embeddings``, with one row per vector.
EMBEDDING_DEVIATIONS = """
WITH grid AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS steps FROM embeddings
    WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)
),
sums AS (
    SELECT dimension, count(*) AS n, sum(x) AS total
    FROM (SELECT unnest(steps) AS x, generate_subscripts(steps, 1) AS dimension FROM (SELECT DISTINCT steps FROM grid))
    GROUP BY dimension
)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM (SELECT vec_id, unnest(steps) AS x, generate_subscripts(steps, 1) AS dimension FROM grid)
    JOIN sums USING (dimension)
GROUP BY vec_id, n
"""
