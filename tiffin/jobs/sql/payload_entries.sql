-- The last value, as text, of every key of every payload that is a JSON object.
SELECT edit_id, entry.key AS name, arg_max_null(entry.value ->> '$', entry.id) AS text
FROM $distinct_edits, json_each(if(json_valid(payload) AND ltrim(payload) LIKE '{%', payload, '{}')) entry
GROUP BY ALL
