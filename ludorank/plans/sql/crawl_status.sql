SELECT CASE WHEN page = 1 THEN 'items' WHEN page > 1 THEN 'ratings' ELSE 'unknown' END AS crawl_pass,
       status,
       count(*) AS n_responses,
       count(DISTINCT url) AS n_urls,
       sum(len(ids))::BIGINT AS n_ids,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY crawl_pass) AS share
FROM ({{requests_sent}})
GROUP BY crawl_pass, status
