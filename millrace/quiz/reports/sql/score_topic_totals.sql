SELECT (SELECT count(*) FROM score_messages) AS messages, count(*) AS records,
       count(DISTINCT name) AS people, min(age) AS min_age, max(age) AS max_age,
       coalesce(sum(list_count(score)), 0)::BIGINT AS scores,
       sum(list_sum(score))::BIGINT AS score_sum,
       sum(list_sum(score)) / sum(list_count(score)) AS score_mean
FROM scores
