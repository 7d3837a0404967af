SELECT * EXCLUDE (last_request_id),
       CASE WHEN last_request_id IS NULL THEN 'KEPT' WHEN user_id IN (SELECT user_id FROM targets) THEN 'UPDATED'
            ELSE 'INSERTED' END AS outcome
FROM $stream_targets
