SELECT date_trunc('second', arrived_at) AS batch_start,
       (row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, name, age))::INT AS place,
       name, age, total
FROM scores QUALIFY place <= 3
