SELECT name, ln(if(points > 0, points, NULL)) AS log_points,
       sqrt(if(points >= 0, points, NULL)) AS root_points,
       (points // 200 * 2 + round_even(points % 200 / 100, 0)::BIGINT) AS hundreds,
       (points & 15)::INT AS shard, (flags & 1) = 1 AS verified,
       ((flags >> 4) & 15)::INT AS notify_level, (flags >> 32) & 4294967295 AS high_word,
       lpad(hex(flags), 16, '0') AS flags_hex
FROM learners
