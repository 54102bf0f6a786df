"""DuckDB SQL implementation of the quality metrics and policy verdicts."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS run
    FROM placed
), repeats AS (
    SELECT row_no, place FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeats, range(5) AS steps(step) GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(body, '!')) AS n_exclamations
    FROM split LEFT JOIN covered USING (row_no)
), ledger AS (
    SELECT *, (n_words < 10)::BIGINT
              + 2 * (100 * n_repeat_words > 20 * n_words)::INT
              + 4 * (100 * n_symbols > 25 * n_words)::INT
              + 8 * (100 * n_letters < 40 * word_chars)::INT
              + 16 * (100 * n_capitals > 60 * n_letters)::INT
              + 32 * (100 * n_dup_lines > 30 * n_lines)::INT
              + 64 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
              + 128 * (100 * n_exclamations > 25 * n_words)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failures & 3 <> 0 AS base_failed,
       failures & 31 = 0 AND bit_count(failures & 224) <= 1 AS kept, failures, 2 AS policy_version
FROM ledger
"""
