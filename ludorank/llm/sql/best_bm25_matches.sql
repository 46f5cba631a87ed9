WITH worded AS ({{lower_case_texts}}), words AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
  FROM worded
), corpus AS (
  SELECT count(*) AS n_docs, (SELECT count(*) FROM words) / count(*) AS mean_length FROM documents
), postings AS (
  SELECT doc_id, word, count(*)::DOUBLE AS tf, count(*) OVER (PARTITION BY word) AS df,
    sum(count(*)) OVER (PARTITION BY doc_id) AS doc_length
  FROM words GROUP BY doc_id, word
), scores AS (
  SELECT q.doc_id AS query_id, d.doc_id, round(sum(
    ln(1 + (n_docs - d.df + 0.5) / (d.df + 0.5))
    * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.doc_length / mean_length))
  ), 6) AS score
  FROM postings q JOIN postings d USING (word), corpus WHERE q.doc_id % 50 = 0 GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
  doc_id, score
FROM scores QUALIFY rank <= 10
