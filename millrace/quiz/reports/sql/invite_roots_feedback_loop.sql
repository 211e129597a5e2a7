WITH RECURSIVE rooted AS (
    SELECT name, name AS root, 0::BIGINT AS depth
    FROM learners WHERE invited_by IS NULL OR invited_by NOT IN (SELECT name FROM learners)
    UNION ALL
    SELECT learners.name, root, depth + 1 FROM learners JOIN rooted ON invited_by = rooted.name
)
SELECT name, root, depth, root IS NULL AS endless FROM learners LEFT JOIN rooted USING (name)
