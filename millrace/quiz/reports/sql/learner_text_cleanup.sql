WITH tidied AS (
    SELECT name, tier, lower(trim(regexp_replace(replace(name, '_', ' '), ' +', ' ', 'g'), ' '))
               AS clean_name,
           string_split(lower(trim(email, ' ')), '@') AS parts,
           if(len(parts) = 2 AND NOT list_contains(parts, ''), parts, NULL) AS mail,
           -- levenshtein counts bytes here, so each code point is first mapped to a single byte.
           list_distinct(string_split(clean_name || mail[1], '')) AS alphabet,
           array_to_string(alphabet, '') AS wide,
           array_to_string([chr(i::INT) FOR c, i IN alphabet], '') AS narrow
    FROM learners
)
SELECT name, clean_name, strlen(name)::INT AS name_bytes, mail[2] AS mail_host,
       left(mail[1], 1) || '***@' || mail[2] AS masked_email,
       levenshtein(translate(clean_name, wide, narrow), translate(mail[1], wide, narrow))::INT
           AS name_distance,
       rpad(upper(tier), 5, '.') AS tier_code
FROM tidied
