WITH unmatched AS (
    SELECT lower(allergy) AS allergy_text, count(DISTINCT user_id) AS user_count
    FROM allergies
    WHERE NOT EXISTS (
        FROM menus
        WHERE lower(allergy) LIKE '%' || lower(nullif(allergen_category, '')) || '%'
           OR lower(ingredients) LIKE '%' || lower(allergy) || '%'
    )
    GROUP BY ALL
), terms AS (
    SELECT lower(allergen_category) AS term FROM menus UNION SELECT lower(ingredient) FROM stock
), distances AS (
    -- DuckDB counts bytes, so each code point is first replaced by one byte: its first place in the term.
    SELECT allergy_text, term, levenshtein(
        array_to_string([chr(1 + instr(term, c)::INT) FOR c IN string_split(allergy_text, '')], ''),
        array_to_string([chr(1 + instr(term, c)::INT) FOR c IN string_split(term, '')], '')
    ) AS distance
    FROM unmatched, terms WHERE term <> ''
)
SELECT allergy_text, user_count, first(term ORDER BY distance, term) AS nearest_term, min(distance) AS edit_distance
FROM unmatched LEFT JOIN (FROM distances WHERE distance <= 2) USING (allergy_text)
GROUP BY ALL
