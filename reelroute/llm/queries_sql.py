"""DuckDB reference SQL for the corpus queries, covering the output columns that do not depend on a model."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BENCHMARK_OVERLAP = rf"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
items AS (
  SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width, words
  FROM (SELECT item_id, regexp_extract_all(translate(text, {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM benchmark)
  WHERE len(words) > 0),
item_windows AS (
  SELECT item, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
  FROM items),
doc_windows AS (
  SELECT row_no, width, first, string_agg(word, ' ') OVER ahead AS run
  FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs),
       (SELECT DISTINCT width FROM items)
  WINDOW ahead AS (PARTITION BY row_no, width ORDER BY first ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
  QUALIFY count(*) OVER ahead = width),
hits AS (
  SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS found
  FROM (SELECT row_no, item, unnest(range(first, first + width)) AS place
        FROM doc_windows JOIN item_windows USING (run))
  GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(translate(text, {_LOWER}), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
runs AS (
  SELECT row_no, string_agg(word, ' ') OVER ahead AS run
  FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
  WINDOW ahead AS (PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
  QUALIFY count(*) OVER ahead = 3 OR first = 1),
docs AS MATERIALIZED (
  SELECT row_no, doc_id, list_distinct(list(run)) AS shingles FROM texts LEFT JOIN runs USING (row_no) GROUP BY ALL),
held AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
  SELECT a.row_no AS a, b.row_no AS b
  FROM held a JOIN held b ON a.shingle = b.shingle AND a.row_no <> b.row_no
  GROUP BY a.row_no, b.row_no, a.size, b.size
  HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(row_no, other) AS (
  SELECT row_no, row_no FROM docs UNION SELECT row_no, b FROM reached JOIN links ON other = a)
SELECT own.doc_id, len(own.shingles) AS n_shingles, component_id, group_size
FROM docs own JOIN (
  SELECT reached.row_no, min(doc_id) AS component_id, count(*) AS group_size
  FROM reached JOIN docs ON other = docs.row_no GROUP BY reached.row_no) USING (row_no)
"""

QUALITY_METRICS = r"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
repeated AS (
  SELECT row_no, first
  FROM (SELECT row_no, first, string_agg(word, ' ') OVER ahead AS run
        FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)
        WINDOW ahead AS (PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))
  QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
covered AS (
  SELECT row_no, count(DISTINCT place) AS n
  FROM (SELECT row_no, unnest(range(first, first + 5)) AS place FROM repeated) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no)
"""

MATCHING_URL_RULES = f"""
WITH rules(rule_host, rule_path) AS (
  VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
urls AS (
  SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, host, path,
       (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
FROM urls
"""
