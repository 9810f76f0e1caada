WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS t (step)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        [
            if(n_words < 50, 'few_words', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
            if(n_symbols > 0.1 * n_words, 'many_symbols', NULL),
            if(n_dup_lines > 0.3 * len(lines), 'repeated_lines', NULL),
            if(word_chars < 3 * n_words, 'short_words', NULL),
            if(word_chars > 12 * n_words, 'long_words', NULL),
            if(len(regexp_extract_all(body, '\p{Lu}')) > 0.4 * word_chars, 'shouting', NULL),
            if(
                len(regexp_extract_all(body, '[\p{L}\p{M}]')) < 0.6 * word_chars, 'few_letters', NULL
            )
        ] AS failures
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT
    * EXCLUDE (failures),
    list_count(failures[1:2]) > 0 AS base_failed,
    list_count(failures) = 0 AS kept,
    CAST(list_sum([if(failures[n + 1] IS NULL, 0, 1 << n) FOR n IN range(8)]) AS BIGINT)
        AS failure_bits,
    2 AS policy_version,
    coalesce(array_to_string(failures, ','), '') AS failed_rules
FROM measured
