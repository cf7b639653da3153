"""Reference DuckDB SQL for the corpus queries that can be expressed as a single statement."""

# Counts the phrases of every length directly, without building a graph.
PHRASE_COLLOCATIONS_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM texts
), starts AS (
    SELECT lang, unnest([words[start:start + 2] FOR start IN generate_series(1, len(words))]) AS ahead FROM pieces
), counts AS (
    SELECT lang, ahead[1:size] AS words, count(*) AS f
    FROM starts, generate_series(1, 3) sizes(size)
    WHERE size <= len(ahead)
    GROUP BY ALL
), subsumed AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM counts WHERE len(words) = 3 AND f >= 10
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut
    FROM counts
    WHERE f >= 10 AND NOT EXISTS (
        FROM subsumed longer
        WHERE longer.lang = counts.lang AND longer.words = counts.words AND 100 * longer.f >= 50 * counts.f
    )
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1:cut]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
), totals AS (
    SELECT lang, count(*) AS n FROM starts GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
