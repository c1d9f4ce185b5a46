"""DuckDB SQL equivalents of the `queries` results that can be expressed exactly, over a view named `documents`."""

_LOWER_ASCII = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXT_MEASURES = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
        FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS places
        FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""

EXACT_LICENSE_MENTIONS = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWER_ASCII}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
    stretches AS (
        SELECT doc_id, place, string_agg(word || ' ', '') OVER ahead AS stretch
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)),
    mentions AS (
        SELECT doc_id, place, CASE
            WHEN stretch LIKE 'gnu general public license %' THEN 'gpl'
            WHEN stretch LIKE 'apache license %' THEN 'apache'
            WHEN stretch LIKE 'cc by %' THEN 'cc-by'
            WHEN stretch LIKE 'mit license %' THEN 'mit' END AS label
        FROM stretches WHERE label IS NOT NULL)
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN mentions USING (doc_id) GROUP BY ALL"""

BACKOFF_SCORES = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM texts),
    grams AS (
        SELECT *, lag(one) OVER reading || ' ' || one AS two,
            lag(one, 2) OVER reading || ' ' || lag(one) OVER reading || ' ' || one AS three
        FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
    elsewhere AS (
        SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
            count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS ones,
            count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS twos,
            count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS threes
        FROM grams),
    scores AS (
        SELECT doc_id, ln(CASE
            WHEN threes > 0 THEN threes / lag(twos) OVER in_order
            WHEN twos > 0 THEN twos / lag(ones) OVER in_order * pow(0.4, least(place, 3) - 2)
            ELSE greatest(ones, 0.5) / greatest(total, 1) * pow(0.4, least(place, 3) - 1) END) AS score
        FROM elsewhere WINDOW in_order AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log_score, exp(-avg(score)) AS perplexity
    FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""

SECRET_COUNTS = r"""
    WITH texts AS (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
    SELECT doc_id,
        len(list_filter(
            regexp_extract_all(
                whole, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
            lambda found: length(found) >= 6)) AS n_assign,
        len(list_filter(regexp_extract_all(whole, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20)) AS n_access,
        len(list_filter(regexp_extract_all(whole, '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
    FROM texts"""

PHRASE_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex({_LOWER_ASCII}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents),
    places AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
    counts AS (
        SELECT lang, size, array_to_string(words[place : place + size - 1], ' ') AS phrase, count(*) AS f
        FROM (SELECT *, generate_subscripts(words, 1) AS place FROM places), range(1, 5) sizes(size)
        WHERE place + size - 1 <= len(words) GROUP BY ALL),
    candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30),
    inside AS (
        SELECT lang, array_to_string(words[opening : closing], ' ') AS phrase, max(f) AS longer
        FROM candidates, range(1, 4) openings(opening), range(2, 5) closings(closing)
        WHERE opening < closing AND closing <= size AND closing - opening + 1 < size GROUP BY 1, 2),
    cuts AS MATERIALIZED (
        SELECT lang, phrase, f AS a, cut, array_to_string(words[:cut], ' ') AS head,
            array_to_string(words[cut + 1:], ' ') AS tail
        FROM (SELECT *, unnest(range(1, size)) AS cut FROM candidates LEFT JOIN inside USING (lang, phrase))
        WHERE 100 * coalesce(longer, 0) < 80 * f),
    scored AS (
        SELECT lang, phrase, a, l, r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
        FROM cuts JOIN (SELECT lang, phrase AS head, f AS l FROM counts) USING (lang, head)
        JOIN (SELECT lang, phrase AS tail, f AS r FROM counts) USING (lang, tail)
        QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n,
        score
    FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000"""
