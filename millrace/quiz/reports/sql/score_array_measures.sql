SELECT message_id, [s FOR s IN score IF s BETWEEN 0 AND 100] AS kept,
       list_reverse_sort(kept)[:3] AS top_three, list_sort(list_distinct(kept)) AS distinct_scores,
       [kept[i + 1] - kept[i] FOR i IN range(1, len(kept))] AS changes,
       coalesce(list_sum([s * i FOR s, i IN kept]), 0)::BIGINT AS weighted_total,
       list_contains(kept, 100) AS has_perfect
FROM (SELECT DISTINCT * FROM scores)
