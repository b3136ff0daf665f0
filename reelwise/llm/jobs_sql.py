"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

CONTAMINATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT DISTINCT id AS item_id, words[place:place + 9] AS phrase
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) starts(place)
    WHERE is_item AND len(words) > 0),
passages AS (
    SELECT id, unnest(list_transform(
        generate_series(1, len(words) - n + 1),
        lambda place: {'place': place, 'phrase': words[place:place + n - 1]}), max_depth := 2)
    FROM split, (SELECT DISTINCT len(phrase) AS n FROM windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM passages JOIN windows USING (phrase),
        unnest(range(place, place + len(phrase))) covered(word)
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item"""

QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
phrases AS (
    SELECT doc_id, unnest(list_transform(
        generate_series(1, len(words) - 2),
        lambda place: {'place': place, 'phrase': words[place:place + 2]}), max_depth := 2)
    FROM split),
repeated AS (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeats
    FROM repeated, unnest(range(place, place + 3)) positions(word) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        len(regexp_extract_all(body, '\p{Lu}')) AS capitals,
        len(regexp_extract_all(body, '[0-9]')) AS digits,
        len(regexp_extract_all(body, '(?m)(?:\.\.\.|…)\r?$')) AS cut_off, len(lines) AS n_lines
    FROM split LEFT JOIN covered USING (doc_id))
SELECT * EXCLUDE (capitals, digits, cut_off, n_lines), NOT (
    base_failed OR word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words
    OR n_symbols > 0.1 * n_words OR greatest(capitals, digits) > 0.4 * word_chars
    OR n_dup_lines > greatest(1, 0.5 * n_lines) OR cut_off > greatest(1, 0.3 * n_lines)) AS kept
FROM measured"""
