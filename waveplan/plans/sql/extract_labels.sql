SELECT reply_id, label_kind, label, ifnull(label IN ('HIGH', 'MEDIUM', 'LOW'), false) AS is_valid
FROM (
    SELECT
        *,
        try_cast(reply AS JSON) -> '$.labels[0]' AS first_entry,
        if(json_type(first_entry) = 'VARCHAR', first_entry ->> '$', NULL) AS label
    FROM classifier_replies
)
