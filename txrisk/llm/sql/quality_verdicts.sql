WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS w,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT n, first, string_agg(word, ' ') OVER three AS words
    FROM (SELECT n, unnest(w) AS word, generate_subscripts(w, 1) AS first FROM texts)
    WINDOW three AS (PARTITION BY n ORDER BY first ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER three = 3
), repeats AS (
    SELECT n, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT n, unnest(range(first, first + 3)) AS place
          FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY n, words) > 1))
    GROUP BY n
), measured AS (
    SELECT doc_id, w, lines, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        len([x FOR x IN w IF regexp_full_match(lower(x),
            'the|of|and|to|a|in|is|that|it|for|was|on|with|as|be|by|at|this|are|from|have|'
            || 'der|die|das|und|in|den|von|zu|mit|sich|des|auf|für|ist|im|nicht|ein|eine|als|'
            || 'de|la|le|et|les|des|en|un|du|une|que|est|pour|qui|dans|par|sur|avec|'
            || 'de|la|que|el|en|y|los|del|se|las|por|un|para|con|no|una|su|al|lo|es')]) AS n_stop_words
    FROM texts LEFT JOIN repeats USING (n)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 10 * n_symbols <= n_words
        AND 5 * len([x FOR x IN w IF NOT regexp_matches(x, '\pL')]) <= n_words
        AND 2 * len([x FOR x IN w IF regexp_full_match(x, '\PL*\p{Lu}\P{Ll}*')]) <= n_words
        AND 20 * n_stop_words >= n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) <= 9 * len(lines)
        AND 10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) <= 3 * len(lines) AS kept
FROM measured
