SELECT r.*, label FROM classifier_replies r JOIN ${extract_labels} USING (reply_id) WHERE is_valid
