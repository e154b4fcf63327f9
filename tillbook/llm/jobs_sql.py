"""DuckDB SQL equivalents of corpus jobs. The queries read from a view named ``documents``."""

LINE_DEDUP = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(line_key) >= 20
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT keyed.*, coalesce(doc_id <> keeper, false) AS is_dropped FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM occurrences GROUP BY lang, phrase HAVING count(*) >= 100
), inner_phrases AS (
    SELECT lang, array_to_string(words[start:stop], ' ') AS phrase, f
    FROM (SELECT *, unnest(range(start, len(words) + 1)) AS stop
          FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM frequent))
    WHERE stop - start + 1 < len(words)
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM frequent ANTI JOIN inner_phrases USING (lang, phrase, f)
), weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * cuts.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.phrase = array_to_string(cuts.words[:cut], ' ')
    JOIN frequent rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(cuts.words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
"""
